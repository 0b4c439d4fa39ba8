"""Writers for the files the jobs exchange.

All writers take the destination as an argument and use Spark's own writers;
``mode`` defaults to ``overwrite`` so a rerun replaces its output instead of
appending duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqrec.functions.columns import format_index_list, pad_fields

DICTIONARY_TABLES = ("index2uri", "uri2index", "index2title", "title2index")


def write_dictionaries(tables: dict[str, DataFrame], folder: str, mode: str = "overwrite") -> None:
    """Write each lookup table as JSON Lines, one folder per table and level.

    Layout: ``<folder>/<table>/level=<level>/part-*.json``; indices are text.
    """
    for name in DICTIONARY_TABLES:
        tables[name].write.mode(mode).partitionBy("level").json(f"{folder}/{name}")


def write_sequence_shards(sequences: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """One text file per shard; each line is ``pid,i0,i1,...`` in pid order.

    Layout: ``<folder>/shard=<label>/part-*.txt``. All rows of a shard go to one
    task (a shard holds a fixed number of sequences), sorted by pid.
    """
    lines = sequences.select(
        "shard",
        "pid",
        F.concat_ws(",", F.col("pid").cast("string"), format_index_list("items")).alias("value"),
    )
    (
        lines.repartition("shard")
        .sortWithinPartitions("shard", "pid")
        .select("shard", "value")
        .write.mode(mode)
        .partitionBy("shard")
        .text(folder)
    )


def write_edges(edges: DataFrame, folder: str, level: str, mode: str = "overwrite") -> None:
    """Store one level's graph as Parquet, clustered and sorted by ``src``.

    Range partitioning on ``src`` keeps a source's edges in one file and lets
    row-group statistics skip files when only some sources are read.
    """
    (
        edges.repartitionByRange("src")
        .sortWithinPartitions("src", "dst")
        .write.mode(mode)
        .parquet(f"{folder}/level={level}")
    )


def write_queries(queries: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headerless CSV: ``pid, seed count, "s0,s1,..."``; no seeds gives an empty field."""
    rows = queries.select(
        F.col("pid").cast("string"),
        F.size("seeds").cast("string").alias("count"),
        format_index_list("seeds").alias("seeds"),
    )
    rows.write.mode(mode).option("emptyValue", "").csv(path)


def write_predictions(picks: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headerless CSV: ``pid, "i0,i1,..."`` with indices in rank order."""
    ordered = picks.groupBy("pid").agg(
        F.array_sort(F.collect_list(F.struct("rank", "idx"))).alias("_ranked")
    )
    rows = ordered.select(
        F.col("pid").cast("string"),
        format_index_list(F.transform("_ranked", lambda x: x["idx"])).alias("picks"),
    )
    rows.write.mode(mode).option("emptyValue", "").csv(path)


def submission_lines(
    decoded: DataFrame, queries: DataFrame, k: int, header: str
) -> DataFrame:
    """``ord, line``: the header at ``ord = -1``, then one line per query in pid order.

    ``decoded`` has ``pid, rank, uri``. Each line is the pid and the URIs in
    rank order, padded with empty fields to exactly ``k`` picks. More than
    ``k`` picks raise an error.
    """
    from seqrec.operators.ordinal import dense_ordinal

    per = decoded.groupBy("pid").agg(
        F.array_sort(F.collect_list(F.struct("rank", "uri"))).alias("_ranked")
    )
    rows = queries.select("pid").join(per, "pid", "left")
    uris = F.transform(F.coalesce("_ranked", F.array()), lambda x: x["uri"])
    checked = F.when(
        F.size(uris) > k,
        F.raise_error(F.concat(F.lit(f"more than {k} picks for query "), F.col("pid").cast("string"))),
    ).otherwise(uris)
    line = F.concat_ws(",", F.col("pid").cast("string"), pad_fields(checked, k))
    lines = dense_ordinal(rows.select("pid", line.alias("line")), [F.col("pid").asc()], out="ord")
    head = lines.sparkSession.createDataFrame([(-1, header)], "ord long, line string")
    return head.unionByName(lines.select(F.col("ord").cast("long"), "line"))


def write_submission(lines: DataFrame, path: str, mode: str = "overwrite", single_file: bool = True) -> None:
    """Submission lines with CRLF line ends, header first, in ``ord`` order.

    With ``single_file`` (what the format asks for) one task sorts and writes
    the lines, so their order never depends on where they lie; for very large runs
    pass ``single_file=False`` to write range-partitioned parts in parallel,
    whose concatenation in part order is the same file.
    """
    ordered = lines.repartition(1).sortWithinPartitions("ord") if single_file else lines.orderBy("ord")
    ordered.select("line").write.mode(mode).option("lineSep", "\r\n").text(path)
