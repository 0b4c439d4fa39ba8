"""Readers for the files the jobs exchange; every reader uses a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.functions.columns import parse_index_list

_DICTIONARY_SCHEMAS = {
    "index2uri": "index string, uri string",
    "uri2index": "uri string, index string",
    "index2title": "index string, title string",
    "title2index": "title string, index string",
}


def read_dictionary(spark: SparkSession, folder: str, table: str, level: str | None = None) -> DataFrame:
    """One lookup table (``level`` plus its two columns, indices as text)."""
    df = spark.read.schema(_DICTIONARY_SCHEMAS[table] + ", level string").json(f"{folder}/{table}")
    return df.where(F.col("level") == level) if level else df


def read_sequence_shards(spark: SparkSession, folder: str) -> DataFrame:
    """``pid, shard, items`` from ``pid,i0,i1,...`` lines; the shard label comes from the folder."""
    lines = spark.read.schema("value string").text(f"{folder}/shard=*")
    fields = F.split("value", ",")
    return lines.select(
        fields[0].cast("long").alias("pid"),
        F.regexp_extract(F.input_file_name(), r"shard=([^/]+)/", 1).alias("shard"),
        F.transform(F.slice(fields, 2, 1 << 30), lambda x: x.cast("int")).alias("items"),
    )


def read_edges(spark: SparkSession, folder: str, level: str) -> DataFrame:
    """``src, dst, score`` of one stored level."""
    return spark.read.schema("src int, dst int, score long").parquet(f"{folder}/level={level}")


def read_queries(spark: SparkSession, path: str) -> DataFrame:
    """``pid, seeds`` from the headerless query file (fields read by position)."""
    rows = spark.read.schema("pid long, count int, seeds string").csv(path)
    return rows.select("pid", parse_index_list("seeds").alias("seeds"))


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """``pid, rank, idx`` from ``pid, "i0,i1,..."`` lines; rank is the 1-based position."""
    rows = spark.read.schema("pid long, picks string").csv(path)
    return rows.select("pid", F.posexplode(parse_index_list("picks")).alias("pos", "idx")).select(
        "pid", (F.col("pos") + 1).cast("int").alias("rank"), "idx"
    )
