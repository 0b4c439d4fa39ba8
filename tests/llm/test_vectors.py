"""Whitening and hard negatives against brute force, odd vectors included."""

import numpy as np
import pytest

from seqrec.llm import hard_negatives as hn
from seqrec.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, row string"
ODD = [(900, None, 1, "x"), (901, [], 1, "x"), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, "x"), (903, [float("nan")] * 6, 1, "x"),
       (904, [float("inf")] * 6, 1, "x"), (905, [1.0, 2.0], 1, "x")]


def clustered(n, seed):
    """Vectors around a few centres, with repeated ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, 6))
    x = (centres[rng.integers(0, 8, n)] + rng.normal(scale=0.2, size=(n, 6))).astype(np.float32)
    x[n // 2:n // 2 + n // 8] = x[0]
    return x, rng.integers(0, 3, n)


@pytest.fixture(scope="module")
def table():
    x, labels = clustered(400, 3)
    return x, labels, [(i, v.tolist(), int(k), "x") for i, (v, k) in enumerate(zip(x, labels))]


def test_whitening_equals_numpy(spark, tmp_path, table, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", 6 * 16)  # many blocks, over several tasks
    x, _, rows = table
    spark.createDataFrame(rows + ODD, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()

    whole = np.floor(x.astype(float) * 64).astype(np.int64) + 1_000_000
    n, sums = len(whole), whole.sum(0)
    centred = whole - sums / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ axes / np.sqrt(variances))[:, ::-1]
    got = found.pivot(index="vec_id", columns="component", values="whitened")
    assert list(got.index) == list(range(n)) and list(got.columns) == [1, 2, 3, 4, 5, 6]
    turned = np.sign((got.to_numpy() * want).sum(0))
    assert np.abs(got.to_numpy() - turned * want).max() < 1e-6
    one = found[found.component == 2].sort_values("vec_id")
    assert one.deviation.tolist() == ((n * whole - sums) ** 2).sum(1).tolist() and set(one.n) == {n}
    assert one.explained.iloc[0] == pytest.approx(variances[-2] / variances.sum()) and one.identity_error.max() < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 1.0], 0, "x")], [(i, [0.5, 1.0], 0, "x") for i in range(5)]])
def test_nothing_to_whiten(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_curve_visits_every_cell_in_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    places = hn.curve_places(cells, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()


def expected_negatives(x, labels, step):
    whole, ids, out = np.floor(x.astype(float) * 256), np.arange(len(x)), []
    for a in ids[::step]:
        score = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, r + 1, i, score[p], score[i]) for r, i in enumerate(near[:5])]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("anchor_values", [hn.ANCHOR_VALUES, 30])
def test_negatives_equal_brute_force(spark, table, monkeypatch, anchor_values):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 20)
    monkeypatch.setattr(hn, "ANCHOR_VALUES", anchor_values)  # one pass, or several
    x, labels, rows = table
    odd = ODD + rows[:50] + [(None, [1.0] * 6, 1, "x"), (1000, [1.0] * 6, None, "x")]
    found = hn.hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), anchor_step=25).collect()
    assert sorted(map(tuple, found)) == expected_negatives(x, labels, 25)


def test_zone_maps_skip_far_blocks(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 20)
    x, _ = clustered(1600, 4)
    whole = np.floor(x.astype(float) * 256)
    vectors = [(i, 0, v.astype(int).tolist()) for i, v in enumerate(whole)]
    stored = hn.blocks(hn.in_curve_order(spark.createDataFrame(vectors, hn.ENTRY))).toArrow()
    merged = []
    merge = hn._merge
    monkeypatch.setattr(hn, "_merge", lambda *found: (merged.append(1), merge(*found)))
    one = hn.Windows(np.array([0]), np.array([1]), whole[:1], np.array([0]), np.array([0.9 * (whole[0] ** 2).sum()]), np.array([np.inf]), False)
    best, _ = hn.best_of_blocks(one, 5, iter(stored.to_batches()))
    assert best[0].tolist() == sorted(whole[1:] @ whole[0])[:-6:-1]
    assert 0 < len(merged) < len(stored) / 4


def test_no_vectors(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []
