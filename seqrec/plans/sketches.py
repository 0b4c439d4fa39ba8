"""Jobs that size the data cheaply with bounded-memory estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.operators import graph as G
from seqrec.operators import sketches as K
from seqrec.operators.occurrences import level_occurrences
from seqrec.plans.dump import Dump

# Relative standard deviation of the distinct-count sketches.
CATALOG_RSD = 0.005
# Registers of a follower sketch, as a power of two: about 0.8% standard error.
FOLLOWER_LG_K = 14
# Heavy hitters: tracks in at least this share of all entries.
HEAVY_SHARE = 0.001
QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10000


def approx_catalog_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tracks, artists and albums, before any vocabulary is fitted."""
    return K.distinct_estimates(Dump(spark, folder).occurrences(), CATALOG_RSD)


def approx_heavy_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks in at least a thousandth of all entries, from one pass of bounded summaries.

    Summaries keep ``2 / HEAVY_SHARE`` counters, so an estimate is at most
    ``HEAVY_SHARE / 2`` of all entries short; reporting at that level keeps
    every track at ``HEAVY_SHARE`` and drops every track below half of it.
    """
    uris = level_occurrences(Dump(spark, folder).slices, "track").select("uri")
    counters = int(round(2 / HEAVY_SHARE))
    hits = K.heavy_hitters(uris, HEAVY_SHARE / 2, counters)
    return hits.select(F.col("item").alias("track_uri"), "est_freq")


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and tail sequence lengths without a full sort."""
    return K.length_quantiles(Dump(spark, folder).sequences("track"), QUANTILES, QUANTILE_ACCURACY)


def approx_neighbour_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct followers per track, without building the graph."""
    dump = Dump(spark, folder)
    pairs = G.forward_pairs(dump.sequences("track"), dump.params.weights)
    return K.follower_estimates(pairs, FOLLOWER_LG_K)
