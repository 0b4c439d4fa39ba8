"""Edge cases: unknown indices, too many picks, shard labels across pid gaps."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from seqrec.operators import sequences as S
from seqrec.operators import vocab as V
from seqrec.sinks.files import submission_lines


def _vocab(spark):
    return spark.createDataFrame(
        [("track", "track:a", 0, 3), ("track", "track:b", 1, 2)], "level string, uri string, idx int, freq long"
    )


def test_decode_fails_on_unknown_index(spark):
    picks = spark.createDataFrame([(1, 1, 0), (1, 2, 7)], "pid long, rank int, idx int")
    with pytest.raises((PySparkException, Py4JJavaError)) as info:
        V.decode(picks, _vocab(spark), "track").collect()
    assert "unknown track index: 7" in str(info.value)


def test_submission_fails_on_too_many_picks(spark):
    decoded = spark.createDataFrame([(1, r, f"track:{r}") for r in range(1, 4)], "pid long, rank int, uri string")
    queries = spark.createDataFrame([(1,)], "pid long")
    with pytest.raises((PySparkException, Py4JJavaError)) as info:
        submission_lines(decoded, queries, 2, "header").collect()
    assert "more than 2 picks" in str(info.value)


def test_submission_pads_short_and_empty_queries(spark):
    decoded = spark.createDataFrame([(1, 1, "track:a")], "pid long, rank int, uri string")
    queries = spark.createDataFrame([(1,), (2,)], "pid long")
    lines = {r.ord: r.line for r in submission_lines(decoded, queries, 3, "header").collect()}
    assert lines == {-1: "header", 0: "1,track:a,,", 1: "2,,,"}


def test_shards_follow_ordinal_not_pid(spark):
    # pids with gaps: shard membership follows the position in pid order.
    seqs = spark.createDataFrame([(p, [0], 1) for p in (3, 10, 11, 500, 501, 9000, 9001)], "pid long, items array<int>, length int")
    got = {r.pid: r.shard for r in S.assign_shards(seqs, 2).collect()}
    assert got == {3: "0-1", 10: "0-1", 11: "2-3", 500: "2-3", 501: "4-5", 9000: "4-5", 9001: "6-7"}
