"""A stored graph after additions, withdrawals and interruptions equals a fresh build."""

import glob
import os

import pytest

from seqrec.operators.graph import cooccurrence
from seqrec.params import Params
from seqrec.sinks import graph_store
from seqrec.sinks.graph_store import GraphStore

WEIGHTS = Params().weights
SEQUENCES = {1: [0, 1, 2, 3], 2: [5, 5, 6], 3: [1, 0, 9], 4: [12, 13], 5: [], 6: [2, 1, 0, 5, 12, 2]}


def table(spark, pids):
    return spark.createDataFrame([(p, SEQUENCES[p]) for p in pids], "pid long, items array<int>")


def requests(spark, *pids):
    return spark.createDataFrame([(p,) for p in pids], "pid long")


def rows(edges):
    return sorted(map(tuple, edges.collect()))


@pytest.fixture
def store(spark, tmp_path):
    return GraphStore(spark, str(tmp_path / "graph"), WEIGHTS, range_size=4, buckets=2)


def test_two_increments_and_a_withdrawal_equal_a_fresh_build(spark, store):
    assert rows(store.edges()) == []
    store.add(table(spark, [1, 2]), "monday")
    store.add(table(spark, [3, 4, 5, 6]), "tuesday")
    store.add(table(spark, [3, 4, 5, 6]), "tuesday")  # delivered twice
    assert rows(store.edges()) == rows(cooccurrence(table(spark, SEQUENCES), WEIGHTS))
    for _ in range(2):  # asked for twice
        store.withdraw(requests(spark, 4, 6, 6, 77))
        assert rows(store.edges()) == rows(cooccurrence(table(spark, [1, 2, 3, 5]), WEIGHTS))
    assert sorted(r.pid for r in store.sequences().collect()) == [1, 2, 3, 5]
    store.withdraw(requests(spark, *SEQUENCES))
    assert rows(store.edges()) == [] and rows(store.sequences()) == []


def test_untouched_ranges_keep_their_files(spark, store):
    store.add(table(spark, [1, 2, 4]), "all")
    before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{store.path}/edges/*/*.parquet")}
    store.withdraw(requests(spark, 4))  # its pair starts at item 12
    after = {f for f in before if os.path.exists(f) and os.stat(f).st_mtime_ns == before[f]}
    assert {f for f in before if "src_range=3" not in f} == after


def test_edges_of_one_range_are_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(graph_store, "TASK_EDGES", 4)
    store = GraphStore(spark, str(tmp_path / "graph"), WEIGHTS)
    store.add(table(spark, SEQUENCES), "all")
    assert len(glob.glob(f"{store.path}/edges/src_range=0/*.parquet")) > 2
    assert rows(store.edges()) == rows(cooccurrence(table(spark, SEQUENCES), WEIGHTS))


def test_pairs_are_dealt_over_tasks_before_they_are_summed(spark, store, monkeypatch):
    real, dealt = graph_store.dealt_in_order, []
    monkeypatch.setattr(graph_store, "dealt_in_order", lambda edges, n: dealt.append(n) or real(edges, n))
    store.add(spark.createDataFrame([(pid, [1, 2]) for pid in range(8)], "pid long, items array<int>"), "all")
    assert dealt[0] == 8  # tasks are as many as the pairs need, however many of them are equal
    assert rows(store.edges()) == [(1, 2, 8 * WEIGHTS[0])]


@pytest.mark.parametrize("stopped_at", ["edges", "sequences"])
def test_an_interrupted_change_is_completed_once(spark, store, monkeypatch, stopped_at):
    store.add(table(spark, [1, 2, 3]), "all")
    real = GraphStore._read

    def failing(self, name, folder=None):
        if folder and name == stopped_at:
            raise OSError("lost the driver")
        return real(self, name, folder)

    with monkeypatch.context() as broken:
        broken.setattr(graph_store.GraphStore, "_read", failing)
        with pytest.raises(OSError):
            store.withdraw(requests(spark, 3))
    store.withdraw(requests(spark, 3))
    assert rows(store.edges()) == rows(cooccurrence(table(spark, [1, 2]), WEIGHTS))
    assert sorted(r.pid for r in store.sequences().collect()) == [1, 2]
