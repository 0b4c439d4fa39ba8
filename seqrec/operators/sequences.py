"""Ordered sequences of item indices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqrec.functions.columns import sorted_values
from seqrec.operators.ordinal import dense_ordinal


def assemble(encoded: DataFrame, key: str = "pid") -> DataFrame:
    """``key, items, length`` from ``key, pos, idx`` rows.

    Equal ``(pos, idx)`` pairs collapse (exact repeats and revisions of a
    playlist merge); one item at two positions stays twice; two items at one
    position are ordered by index. The shuffle is on ``key`` only, and each
    group is one playlist, bounded by the playlist's length.
    """
    grouped = encoded.groupBy(key).agg(F.collect_set(F.struct("pos", "idx")).alias("_pairs"))
    items = sorted_values(F.col("_pairs"), "idx")
    return grouped.select(key, items.alias("items")).withColumn("length", F.size("items"))


def assign_shards(sequences: DataFrame, shard_rows: int, key: str = "pid") -> DataFrame:
    """Add ``shard``: the n-th sequence in ``key`` order goes to shard ``n // shard_rows``.

    The label is ``'<first>-<last>'`` of the shard's ordinal range. The ordinal
    is computed with range partitions, not one window over all sequences.
    """
    numbered = dense_ordinal(sequences, [F.col(key).asc()], out="_ordinal")
    first = (F.floor(F.col("_ordinal") / shard_rows) * shard_rows).cast("long")
    label = F.format_string("%d-%d", first, first + F.lit(shard_rows - 1))
    return numbered.withColumn("shard", label).drop("_ordinal")


def length_histogram(sequences: DataFrame) -> DataFrame:
    """``length, sequences``: how many sequences have each length."""
    return sequences.groupBy("length").agg(F.count(F.lit(1)).alias("sequences"))


def recent_window(seeds: str, window: int) -> F.Column:
    """The last ``window`` items, newest first (all of them, reversed, when fewer)."""
    return F.slice(F.reverse(F.col(seeds)), 1, window)
