"""Bounded-memory estimates: distinct counts, heavy hitters and quantiles.

Distinct counts use Spark's HyperLogLog++ aggregate and quantiles its
Greenwald-Khanna aggregate. Heavy hitters use mergeable Misra-Gries summaries:
each task keeps at most ``counters`` counters however many items it sees; the
summaries are added up by item and cut back to ``counters`` once. An estimate
never exceeds the true count and falls short of it by at most
``N / (counters + 1)`` for ``N`` items in total.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqrec.operators import summaries
from seqrec.session import cut_lineage

# The summaries run in Python workers; ship their module by value.
cloudpickle.register_pickle_by_value(summaries)

def heavy_hitters(items: DataFrame, share: float, counters: int) -> DataFrame:
    """``item, est_freq``: items whose estimated count reaches ``share`` of all items.

    With ``counters >= 1 / share`` every item at ``2 * share`` or more is
    reported and none below ``share``. Only summaries (at most ``counters``
    rows per task) are shuffled, and the final cut reads ``counters + 1``
    numbers.
    """
    partial = items.select(F.col(items.columns[0]).alias("item")).mapInPandas(
        summaries.misra_gries(counters), summaries.SUMMARY
    )
    merged = partial.groupBy("item").agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
    merged = cut_lineage(merged)
    total_row = merged.where(F.col("item").isNull()).select("total").first()
    total = int(total_row["total"]) if total_row else 0
    kept = merged.where(F.col("item").isNotNull())
    top = kept.orderBy(F.col("count").desc()).limit(counters + 1).select("count").collect()
    cut = int(top[-1]["count"]) if len(top) > counters else 0
    estimates = kept.select("item", (F.col("count") - F.lit(cut)).alias("est"))
    return estimates.where(F.col("est") >= F.lit(share * total)).select(
        "item", F.col("est").cast("double").alias("est_freq")
    )


def distinct_estimates(occ: DataFrame, rsd: float) -> DataFrame:
    """``level, distinct_uris``: HyperLogLog++ estimate of distinct URIs per level."""
    return occ.groupBy("level").agg(
        F.approx_count_distinct("uri", rsd).cast("double").alias("distinct_uris")
    )


def length_quantiles(sequences: DataFrame, qs: list[float], accuracy: int) -> DataFrame:
    """``q, length``: approximate quantiles of sequence length (rank error ``N / accuracy``)."""
    est = sequences.agg(F.percentile_approx("length", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("length"))
    return est.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("length").cast("int"))


def follower_estimates(pairs: DataFrame, lg_k: int) -> DataFrame:
    """``idx, est_out_degree``: distinct followers per item, straight from the pairs.

    One HyperLogLog sketch per item, of ``2 ** lg_k`` registers at most: it stays as
    small as a list of the followers while there are few, and exact with them.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("dst", F.lit(lg_k)))
    return pairs.groupBy(F.col("src").alias("idx")).agg(sketch.cast("double").alias("est_out_degree"))
