"""Equi-joins against per-item lookup tables that stay safe when keys are hot.

A lookup against the vocabulary (or per-item neighbour lists) meets hot keys:
one popular track may sit in a large share of all rows. The lookup table has
one row per item, so its size is known by counting it:

* up to ``max_rows`` rows it is broadcast and every row is matched map-side,
  in one pass, with no shuffle of the large side at all;
* beyond that, both sides are shuffled on the key plus a salt. Rows of the
  ``hot_items`` most popular items spread over ``salts`` partitions, and those
  items' lookup rows are copied once per salt (``hot_items * salts`` extra
  rows, a fixed bound); other keys keep salt 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast; with a URI each, they take about 150 MB.
BROADCAST_ROWS = 1_000_000
# Items with an index below this are treated as hot when salting.
HOT_ITEMS = 1000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    hot: Column,
    how: str = "inner",
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """``rows`` joined to ``lookup`` (one row per ``key``) with a checked broadcast or a salted shuffle.

    ``hot`` selects the lookup rows of the most popular keys (at most
    ``HOT_ITEMS`` rows, e.g. ``idx < HOT_ITEMS``); it is only used when the
    table is too large to broadcast. ``how`` is ``inner`` or ``left``.
    """
    if lookup.count() <= max_rows:
        # Size checked just above.
        return rows.join(F.broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, hot, how)


def salted_join(rows: DataFrame, lookup: DataFrame, key: str, hot: Column, how: str = "inner") -> DataFrame:
    """Shuffle join on ``(key, salt)``; hot keys spread over as many salts as shuffle partitions."""
    spark = rows.sparkSession
    salts = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # At most HOT_ITEMS keys reach the driver, to mark hot rows on the large side.
    hot_keys = [r[0] for r in lookup.where(hot).select(key).limit(HOT_ITEMS).collect()]
    is_hot = F.col(key).isin(hot_keys) if hot_keys else F.lit(False)
    salted_rows = rows.withColumn(
        "_salt",
        F.when(is_hot, F.pmod(F.monotonically_increasing_id(), F.lit(salts))).otherwise(F.lit(0)).cast("long"),
    )
    copies = F.when(is_hot, F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).otherwise(
        F.array(F.lit(0).cast("long"))
    )
    salted_lookup = lookup.withColumn("_salt", F.explode(copies))
    return salted_rows.join(salted_lookup, [key, "_salt"], how).drop("_salt")
