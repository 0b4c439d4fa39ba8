"""Physical plans keep the work distributed and inside the JVM."""

import random

from pyspark.sql import functions as F

from seqrec.operators import graph as G
from seqrec.operators.ordinal import dense_ordinal
from seqrec.plans import jobs
from seqrec.plans.dump import Dump


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_graph_build_is_jvm_only_and_partitioned(spark, sf0001):
    dump = Dump(spark, sf0001)
    plan = _plan(G.cooccurrence(dump.sequences("track"), dump.params.weights))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan
    assert "SinglePartition" not in plan
    # Map-side partial aggregation before the (src, dst) shuffle.
    assert "partial_sum" in plan


def test_scan_reads_only_needed_entry_fields(spark, sf0001):
    dump = Dump(spark, sf0001)
    plan = dump.encoded("track")._jdf.queryExecution().executedPlan().toString()
    assert "track_name" not in plan and "album_uri" not in plan


def test_top_neighbours_limits_before_shuffle(spark, sf0001):
    plan = _plan(jobs.top_neighbours(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_only_the_walk_runs_python(spark, sf0001):
    plan = _plan(Dump(spark, sf0001).recommendations("track"))
    assert plan.count("MapInPandas") == 1
    assert "BatchEvalPython" not in plan


def test_dense_ordinal_matches_sorted_positions(spark):
    rng = random.Random(7)
    rows = [(rng.choice("xyz"), rng.randint(0, 5), f"u{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "g string, f int, u string")
    got = {
        (r.g, r.u): r.n
        for r in dense_ordinal(df, [F.col("f").desc(), F.col("u").asc()], out="n", group="g", num_partitions=7).collect()
    }
    for g in "xyz":
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        assert [got[(g, r[2])] for r in ordered] == list(range(len(ordered)))


def test_lookup_join_equals_plain_join_both_ways(spark):
    from seqrec.operators.joins import lookup_join

    rng = random.Random(3)
    # Made-up rows where key 0 holds a third of all rows, plus an unknown key.
    rows = [(0, i) for i in range(300)] + [(rng.randint(0, 40), i) for i in range(600)] + [(99, 1)]
    left = spark.createDataFrame(rows, "k int, v int")
    lookup = spark.createDataFrame([(k, f"u{k}") for k in range(41)], "k int, name string")
    for how in ("inner", "left"):
        want = sorted(left.join(lookup, "k", how).collect())
        for max_rows in (0, 1000):  # salted shuffle, then broadcast
            joined = lookup_join(left, lookup, "k", F.col("k") < 5, how, max_rows=max_rows)
            assert sorted(joined.select("k", "v", "name").collect()) == want, (how, max_rows)


def test_salted_join_spreads_a_hot_key(spark):
    from seqrec.operators.joins import salted_join

    left = spark.createDataFrame([(0, i) for i in range(800)] + [(1, 0)], "k int, v int")
    lookup = spark.createDataFrame([(0, "a"), (1, "b")], "k int, name string")
    # Keep Spark from broadcasting the tiny lookup or merging the tiny shuffle
    # partitions, so the salted shuffle is what runs.
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled"]
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set(keys[0], "-1")
    spark.conf.set(keys[1], "false")
    try:
        joined = salted_join(left, lookup, "k", F.col("k") == 0)
        tagged = joined.withColumn("p", F.spark_partition_id())
        per_task = tagged.groupBy("p").count().collect()
        assert joined.count() == 801
        assert max(r["count"] for r in per_task) < 800
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
