"""Dense global row numbers without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the full sort key and sorted within
partitions; the partitions are fixed by a checkpoint (range bounds come from
sampling, so two evaluations could cut differently); every row then gets its
position inside its partition, and the cumulative sizes of the preceding
partitions are added. Only one row per partition (and group) reaches the small
offset table, so what is broadcast is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqrec.session import cut_lineage


def dense_ordinal(
    df: DataFrame,
    order: list[Column],
    out: str,
    group: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... in ``order``, restarting for every ``group`` value.

    ``order`` (with ``group``) must be a total order on the rows, so that the
    numbering is deterministic.
    """
    keys = ([F.col(group).asc()] if group else []) + order
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges; merged ranges stay contiguous, so the numbering is unaffected.
    ranged = (
        df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    ).sortWithinPartitions(*keys)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    )
    fixed = cut_lineage(tagged)

    span_keys = ["_part"] + ([group] if group else [])
    spans = fixed.groupBy(*span_keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    # The span table has at most (partitions x groups) rows.
    before = (Window.partitionBy(group) if group else Window.partitionBy()).orderBy("_part")
    spans = spans.select(
        *span_keys,
        "_first",
        F.coalesce(
            F.sum("_n").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = fixed.join(F.broadcast(spans), span_keys)
    return numbered.select(
        *[c for c in df.columns],
        (F.col("_offset") + F.col("_row") - F.col("_first")).alias(out),
    )
