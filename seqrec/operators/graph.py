"""The directed, distance-weighted co-occurrence graph.

``score(a, b)`` sums ``weights[d - 1]`` over every place where ``b`` stands
``d`` places after ``a`` in one sequence (``1 <= d <= len(weights)``). Edges
point forward only and are neither mirrored nor normalised; self-pairs count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pairs_by_distance(df: DataFrame, weights: Sequence[int], keep: list[str]) -> DataFrame:
    """``keep..., place, distance, src, dst, weight`` without per-element lambdas.

    One row per sequence and distance ``d``; the pairs at distance ``d`` are the
    list zipped with itself shifted by ``d`` (``slice`` and ``arrays_zip``).
    """
    frame = len(weights)
    by_d = df.select(*keep, "items", F.explode(F.sequence(F.lit(1), F.lit(frame))).alias("distance"))
    m = F.size("items") - F.col("distance")
    zipped = F.when(
        m > 0,
        F.arrays_zip(
            F.sequence(F.lit(0), m - 1).alias("place"),
            F.slice("items", 1, F.greatest(m, F.lit(1))).alias("src"),
            F.slice("items", F.col("distance") + 1, F.greatest(m, F.lit(1))).alias("dst"),
        ),
    )
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), F.col("distance"))
    return by_d.select(*keep, "distance", weight.alias("weight"), F.inline(zipped))


def forward_pairs(sequences: DataFrame, weights: Sequence[int], key: str = "pid") -> DataFrame:
    """``key, place, distance, src, dst, weight``: every weighted forward pair."""
    pairs = pairs_by_distance(sequences, weights, [key])
    return pairs.select(
        key, F.col("place").cast("int"), F.col("distance").cast("int"), "src", "dst", F.col("weight").cast("int")
    )


def cooccurrence(sequences: DataFrame, weights: Sequence[int]) -> DataFrame:
    """``src, dst, score``: pair weights summed over all sequences.

    Pairs are generated inside each sequence's row (no self-join, no window)
    and summed with a map-side partial aggregate, so a hot pair costs one
    row per task before the shuffle.
    """
    pairs = pairs_by_distance(sequences, weights, [])
    edges = pairs.groupBy("src", "dst").agg(F.sum("weight").alias("score"))
    return edges.where(F.col("score") > 0).select(
        F.col("src").cast("int"), F.col("dst").cast("int"), F.col("score").cast("long")
    )


def top_ranked(edges: DataFrame, by: str, other: str, n: int) -> DataFrame:
    """``by, rank, other, score``: the ``n`` best edges per ``by`` value.

    Order is score descending, then ``other`` ascending. With a literal ``n``
    Spark inserts a per-partition group limit before the shuffle, so a node
    with millions of edges sends only ``n`` rows per task.
    """
    w = Window.partitionBy(by).orderBy(F.col("score").desc(), F.col(other).asc())
    ranked = edges.select(by, other, "score", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= n).select(by, F.col("rank").cast("int"), other, "score")


def top_neighbours(edges: DataFrame, n: int) -> DataFrame:
    """``src, rank, dst, score``: each item's ``n`` best followers."""
    return top_ranked(edges, "src", "dst", n)


def top_predecessors(edges: DataFrame, n: int) -> DataFrame:
    """``dst, rank, src, score``: each item's ``n`` best predecessors (the graph read backwards)."""
    return top_ranked(edges, "dst", "src", n)


def node_degrees(edges: DataFrame) -> DataFrame:
    """``idx, out_degree, in_degree, out_score`` for every node with an edge."""
    out = edges.groupBy(F.col("src").alias("idx")).agg(
        F.count(F.lit(1)).alias("out_degree"), F.sum("score").alias("out_score")
    )
    inc = edges.groupBy(F.col("dst").alias("idx")).agg(F.count(F.lit(1)).alias("in_degree"))
    both = out.join(inc, "idx", "full")
    return both.select(
        "idx",
        F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
        F.coalesce("out_score", F.lit(0)).cast("long").alias("out_score"),
    )


def graph_summary(edges: DataFrame) -> DataFrame:
    """One row: ``edges, total_score, self_edges, nodes``.

    Each edge contributes its source (with the edge's figures) and its target
    (with zeros) to one aggregate; ``nodes`` is the distinct count over both.
    """
    ends = edges.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("src").alias("node"),
                    F.lit(1).alias("edge"),
                    F.col("score").cast("long").alias("score"),
                    (F.col("src") == F.col("dst")).cast("int").alias("self"),
                ),
                F.struct(
                    F.col("dst").alias("node"),
                    F.lit(0).alias("edge"),
                    F.lit(0).cast("long").alias("score"),
                    F.lit(0).alias("self"),
                ),
            )
        )
    )
    return ends.agg(
        F.coalesce(F.sum("edge"), F.lit(0)).cast("long").alias("edges"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("long").alias("total_score"),
        F.coalesce(F.sum("self"), F.lit(0)).cast("long").alias("self_edges"),
        F.count_distinct("node").alias("nodes"),
    )


def expected_total_score(sequences: DataFrame, weights: Sequence[int]) -> DataFrame:
    """One row ``total_score``: the closed form sum of weights over sequence lengths."""
    n = F.col("length")
    per_seq = sum(
        (F.lit(w) * F.greatest(n - F.lit(d), F.lit(0)) for d, w in enumerate(weights, start=1)),
        F.lit(0),
    )
    return sequences.agg(F.coalesce(F.sum(per_seq), F.lit(0)).cast("long").alias("total_score"))
