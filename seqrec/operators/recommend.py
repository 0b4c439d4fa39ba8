"""Continuation of partial sequences by round-robin over co-occurring items.

For one query (see :func:`continue_query` for the exact walk):

1. A query without seeds takes the first ``cold_seeds`` items of its own
   shuffled popularity pool as seeds. Seeds are never recommended.
2. Round 1 visits the last ``window`` seeds, newest first; a repeated seed gets
   one turn per appearance.
3. In its turn a seed adds up to ``batch`` of its best unseen neighbours
   (score descending, index ascending); seen neighbours are skipped and do not
   use up the batch. Scores are never summed across seeds.
4. A round that added nothing adds up to ``batch`` unseen pool items instead.
5. If a round added at most ``window`` items, the next visits all seeds oldest
   first, otherwise the first ``window`` seeds oldest first.
6. Stop at ``k`` picks (mid-turn if need be), or when a round over all seeds
   adds nothing, fill included.

Picks never become seeds, so a walk reads only the seeds' own neighbour lists.
Every neighbour a seed consumes is either another seed or a pick, so a seed's
list cut to ``k`` after removing the query's seeds loses nothing.

Distribution: queries are independent. Neighbour lists are ranked once per
item (a per-partition group limit caps what a hot item shuffles), fetched per
(query, seed) with an equi-join on the seed (lists broadcast when their
total size is within a bound, else salted on the most popular items, so hot
seeds never meet in one task), clustered by query,
and walked in ``mapInPandas`` over Arrow batches that hold one row per
(query, seed), so memory holds one batch and one query.
Neither the graph nor the query set passes through the driver.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqrec.functions.columns import pool_order_key
from seqrec.operators import walk
from seqrec.operators.graph import top_neighbours
from seqrec.operators.joins import HOT_ITEMS, lookup_join
from seqrec.params import Params
from seqrec.session import cut_lineage

# Neighbour lists are broadcast while their total length stays within this many items.
LIST_ITEMS_BROADCAST = 50_000_000

# The walk runs in Python workers; ship its module by value so that workers
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(walk)

PICKS = T.StructType(
    [
        T.StructField("pid", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("idx", T.IntegerType()),
        T.StructField("origin", T.StringType()),
        T.StructField("round", T.IntegerType()),
    ]
)


def shuffled_pool(query_id: Column, pool_size: int, seed: int) -> Column:
    """``array<int>``: the pool ``0..pool_size-1`` in the query's own order.

    The order is the lower-case hex md5 of ``'<seed>:<query>:<idx>'``, then idx.
    """
    if pool_size <= 0:
        return F.array().cast("array<int>")
    keyed = F.transform(
        F.sequence(F.lit(0), F.lit(pool_size - 1)),
        lambda i: F.struct(pool_order_key(seed, query_id, i).alias("k"), i.alias("idx")),
    )
    return F.transform(F.array_sort(keyed), lambda x: x["idx"])


def pool_ranks(queries: DataFrame, pool_size: int, seed: int) -> DataFrame:
    """``pid, pool_rank, idx``: every query's permutation of the pool, ranks from 1."""
    pools = queries.select("pid", shuffled_pool(F.col("pid"), pool_size, seed).alias("pool"))
    return pools.select("pid", F.posexplode("pool").alias("pos", "idx")).select(
        "pid", (F.col("pos") + 1).cast("int").alias("pool_rank"), F.col("idx").cast("int")
    )


def with_cold_start(queries: DataFrame, pool_size: int, params: Params) -> DataFrame:
    """``pid, seeds, cold``: a query without seeds takes its first pool items as seeds.

    The pool is only computed for queries that need it.
    """
    empty = F.size("seeds") == 0
    cold_seeds = F.slice(shuffled_pool(F.col("pid"), pool_size, params.seed), 1, params.cold_seeds)
    return queries.select(
        "pid",
        F.when(empty, cold_seeds).otherwise(F.col("seeds")).alias("seeds"),
        empty.alias("cold"),
    )


def candidate_lists(queries: DataFrame, edges: DataFrame, params: Params, bound: int, scores: bool = False) -> DataFrame:
    """``pid, seed, dsts``: per query and distinct seed, its neighbours in rank order.

    Neighbours that are seeds of the query are removed, then the list is cut
    to ``k``. ``bound`` must be at least ``k`` plus the largest number of
    distinct seeds of any query; it caps the per-item ranking. Edges with a
    ``rank`` (:mod:`seqrec.sinks.neighbours`) are not ranked again. With
    ``scores``, ``dsts`` holds structs of ``dst, score``.
    """
    pairs = queries.select("pid", "seeds", F.explode(F.array_distinct("seeds")).alias("seed"))
    used = pairs.select(F.col("seed").alias("src")).distinct()
    wanted = edges.join(used, "src", "left_semi")
    ranked = wanted.where(F.col("rank") <= bound) if "rank" in edges.columns else top_neighbours(wanted, bound)
    item = F.struct("dst", "score") if scores else F.col("dst")
    lists = ranked.groupBy("src").agg(
        F.array_sort(F.collect_list(F.struct("rank", item.alias("item")))).alias("_ranked")
    )
    lists = lists.select(F.col("src").alias("seed"), F.transform("_ranked", lambda x: x["item"]).alias("_dsts"))
    # Materialised once: counted for the broadcast check, then joined.
    lists = cut_lineage(lists)
    # Each list holds up to `bound` items; the row bound keeps a broadcast small.
    joined = lookup_join(
        pairs, lists, "seed", F.col("seed") < HOT_ITEMS, max_rows=max(1, LIST_ITEMS_BROADCAST // bound)
    )
    unseen = F.filter("_dsts", lambda d: ~F.array_contains(F.col("seeds"), d["dst"] if scores else d))
    return joined.select("pid", "seed", F.slice(unseen, 1, params.k).alias("dsts"))


def candidate_rows(lists: DataFrame) -> DataFrame:
    """``pid, seed, rank, dst, score``: :func:`candidate_lists` with scores as ranked rows."""
    rows = lists.select("pid", "seed", F.posexplode("dsts").alias("pos", "d"))
    return rows.select("pid", "seed", (F.col("pos") + 1).cast("int").alias("rank"), "d.dst", "d.score")


def vocabulary_size(vocab: DataFrame, level: str) -> int:
    """Number of items of one level (one small aggregate)."""
    row = vocab.where(F.col("level") == level).agg(F.max("idx").alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"]) + 1


def seed_bound(queries: DataFrame, params: Params) -> int:
    """``k`` plus the largest number of distinct seeds of any query (one small aggregate)."""
    row = queries.agg(F.max(F.size(F.array_distinct("seeds"))).alias("m")).first()
    most = 0 if row is None or row["m"] is None else max(int(row["m"]), 0)
    return params.k + max(most, params.cold_seeds)


def recommend(
    queries: DataFrame,
    edges: DataFrame,
    vocab_size: int,
    params: Params = Params(),
) -> DataFrame:
    """``pid, rank, idx, origin, round``: up to ``k`` picks per query.

    ``queries`` has ``pid, seeds`` (``array<int>``, possibly empty);
    ``edges`` has ``src, dst, score`` over the same vocabulary, and ``rank`` if stored ranked.
    """
    pool_size = min(params.pool_size, vocab_size)
    # Materialised once: the seed bound and the walk both read it.
    seeded = cut_lineage(with_cold_start(queries, pool_size, params))
    bound = seed_bound(seeded, params)
    lists = candidate_lists(seeded, edges, params, bound)
    # One row per query (its seeds) and one per (query, seed) list, clustered
    # by pid and sorted so a query's rows are consecutive, its seeds first.
    heads = seeded.select(
        "pid", "seeds", F.lit(None).cast("int").alias("seed"), F.lit(None).cast("array<int>").alias("dsts")
    )
    bodies = lists.select("pid", F.lit(None).cast("array<int>").alias("seeds"), "seed", "dsts")
    work = (
        heads.unionByName(bodies)
        .repartition("pid")
        .sortWithinPartitions("pid", F.col("seed").asc_nulls_first())
    )
    walker = walk.walk_batches(params.k, params.window, params.batch, pool_size, params.seed)
    return work.mapInPandas(walker, PICKS)


def origin_summary(queries: DataFrame, picks: DataFrame, k: int) -> DataFrame:
    """``pid, picks, cooc_picks, fill_picks, rounds, short`` per query, also without picks."""
    per = picks.groupBy("pid").agg(
        F.count(F.lit(1)).alias("picks"),
        F.count(F.when(F.col("origin") == "cooc", 1)).alias("cooc_picks"),
        F.count(F.when(F.col("origin") == "fill", 1)).alias("fill_picks"),
        F.max("round").alias("rounds"),
    )
    joined = queries.select("pid").join(per, "pid", "left")
    return joined.select(
        "pid",
        F.coalesce("picks", F.lit(0)).cast("int").alias("picks"),
        F.coalesce("cooc_picks", F.lit(0)).cast("int").alias("cooc_picks"),
        F.coalesce("fill_picks", F.lit(0)).cast("int").alias("fill_picks"),
        F.coalesce("rounds", F.lit(0)).cast("int").alias("rounds"),
        (F.coalesce("picks", F.lit(0)) < k).alias("short"),
    )
