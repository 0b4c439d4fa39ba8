"""From raw documents to token files, in five stages.

Toxic documents go, one document of each group of near copies stays, documents
with benchmark passages go, the sources are mixed to their target weights in
training order, and the rest is written as token ids. Each stage reads what the
one before it has written.

Every stage keeps all columns of ``documents``. Of equal rows one stays; near copies
that share a doc_id stay or go together, all else is decided row by row; documents
without a doc_id are judged like all others; an empty table passes through all stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.llm import decontamination, mixing, near_copies, token_files, toxicity
from seqrec.llm.labelled import fold, training_sample
from seqrec.session import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, by a lexicon learned from the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    sample = training_sample(docs, labels, "toxic", fold(F.col("doc_id"), 5) != 0, toxicity.SAMPLE_ROWS)
    return toxicity.harmless(docs, toxicity.fit(sample))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column."""
    while name in docs.columns:
        name += "_"
    return name


def distinct_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with one of each group of equal rows; only rows that repeat are compared in full."""
    mark = free_name(docs, "mark")
    marked = docs.withColumn(mark, F.xxhash64(*docs.columns))
    repeated = marked.groupBy(mark).agg(F.count("*").alias("rows")).where("rows > 1").select(mark)
    once = marked.join(repeated, mark, "left_anti")
    return once.unionByName(marked.join(repeated, mark, "left_semi").dropDuplicates()).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, by shingles of five words, and all others.

    A document without an id is known by a number from its text, above all ids.
    """
    name = free_name(docs, "name")
    unnamed = F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 62))
    named = docs.withColumn(name, F.coalesce(F.col("doc_id").cast("long"), unnamed))
    found = near_copies.near_copies(named.select(F.col(name).alias("doc_id"), "text"), size=5, similarity=80)
    copies = found.where("NOT kept").select(F.col("doc_id").alias(name)).distinct()
    return distinct_rows(named).join(copies, name, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    row = free_name(docs, "row")
    keyed = docs.withColumn(row, decontamination.row_key())
    return keyed.join(leaks.select(F.col("row").alias(row)), row, "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixed corpus in training order, a row for each time a document is read."""
    return mixing.curriculum(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The index of the token files written for the mixed corpus, in the order in which its files hold it."""
    placed = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"))
    return token_files.token_file_index(spark, placed, order=("file", "place"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = fresh_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
