"""Text likelihoods against sums over all state paths, and on held-out text. All texts are made up for the tests."""

import math
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from seqrec.llm import language_model as lm

RNG = np.random.default_rng(5)
STATES, SYMBOLS = 3, 4


@pytest.fixture(scope="module")
def model():
    def rows(*shape):
        x = RNG.random(shape) + 0.05
        return x / x.sum(-1, keepdims=True)

    return lm.Model(rows(STATES), rows(STATES, STATES), rows(STATES, SYMBOLS).T.copy())


def paths(model, text):
    """Every way to write ``text``, with its probability."""
    for path in product(range(STATES), repeat=len(text)):
        p = model.start[path[0]]
        for a, b in zip(path, path[1:]):
            p *= model.moves[a, b]
        yield path, p * math.prod(model.writes[s, k] for s, k in zip(text, path))


def test_likelihood_is_the_sum_over_all_paths(model):
    texts = [[0], [1, 2, 3, 0, 0], [3, 3], [2, 1, 0]]
    found = lm.log_likelihoods(model, np.concatenate(texts), np.array([len(t) for t in texts]))
    assert found == pytest.approx([math.log10(sum(p for _, p in paths(model, t))) for t in texts])


def test_expected_counts_weigh_all_paths(model):
    texts = [[1, 2, 3, 0], [2], [0, 0, 1]]
    start, moves, writes = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((SYMBOLS, STATES))
    for text in texts:
        whole = sum(p for _, p in paths(model, text))
        for path, p in paths(model, text):
            start[path[0]] += p / whole
            for a, b in zip(path, path[1:]):
                moves[a, b] += p / whole
            for s, k in zip(text, path):
                writes[s, k] += p / whole
    sizes = np.array([len(t) for t in texts])
    found = lm.expected_counts(model, np.concatenate(texts), np.cumsum(sizes) - sizes, sizes)
    for got, want in zip(found, (start, moves, writes)):
        assert got == pytest.approx(want)


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [None]


@pytest.mark.parametrize("frequent", [lm.FREQUENT, 40])
def test_documents_are_scored_like_brute_force_and_better_than_by_counts(spark, tmp_path, monkeypatch, frequent):
    monkeypatch.setattr(lm, "FREQUENT", frequent)
    vocabularies = [[f"{a}{b}" for a in first for b in "aeiou"] for first in ("bdg", "ptk", "mnl")]
    texts = [" ".join(RNG.choice(vocabularies[i % 3], 60)) for i in range(150)]
    texts += ["", None, " \n\t", "Ba BA ba", "É é ba ba", "unseen words only", "ba " * 3000, texts[0], texts[0]]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "ba de", 1), (0, texts[0], 1)]
    spark.createDataFrame(rows, "doc_id long, text string, score int").write.parquet(f"{tmp_path}/documents.parquet")
    found = lm.document_likelihoods(spark, str(tmp_path)).collect()

    held = {i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _, _ in rows}
    counts = Counter(t for i, text, _ in rows if not held[i] for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    want = sorted((i is None, i or 0, held[i], len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), n,
                   round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens(t)), 6)) for i, t, _ in rows)
    assert sorted((r.doc_id is None, r.doc_id or 0, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                  for r in found) == want
    new = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id < 150]
    assert sum(r.score for r in new) > 0.9 * sum(r.base_score for r in new)
    assert len({r.score for r in found if r.doc_id in (0, 157, 158)}) == 1


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert lm.document_likelihoods(spark, str(tmp_path)).collect() == []
