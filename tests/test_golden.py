"""Hand-traced vocabulary, graph and continuation cases."""

from seqrec.operators import graph as G
from seqrec.operators import recommend as R
from seqrec.operators.walk import continue_query
from seqrec.params import Params
from seqrec.plans.dump import Dump
from tests.fixtures import VOCAB, corpus, expected_edges


def test_vocabulary_is_dense_by_popularity(spark):
    dump = Dump(spark, "unused", playlists=corpus(spark))
    got = {(r.uri, r.idx, r.freq) for r in dump.vocab.where("level = 'track'").collect()}
    assert got == {(f"track:{k}", i, f) for k, (i, f) in VOCAB.items()}


def test_graph_matches_hand_trace(spark):
    dump = Dump(spark, "unused", playlists=corpus(spark))
    edges = {(r.src, r.dst, r.score) for r in dump.graph("track").collect()}
    assert edges == expected_edges()
    assert len(edges) == 20 and sum(e[2] for e in edges) == 71


def test_total_score_law(spark):
    dump = Dump(spark, "unused", playlists=corpus(spark))
    seqs = dump.sequences("track")
    total = G.expected_total_score(seqs, Params().weights).first()["total_score"]
    assert total == sum(r.score for r in dump.graph("track").collect())


NAMES = "c b a d e f g h".split()
CASES = [
    ("a c", "b:1 d:1 e:1 g:2 f:2"),
    ("h", "c:1* b:1* a:2* d:2* e:3*"),
    ("d f h", "c:1* b:1* e:2 a:3* g:3*"),
    ("", "a:1 d:1 g:1 e:1 f:2"),
    ("h h c d", "e:1 f:1 b:1 a:1 g:2*"),
    ("c c", "b:1 a:1 d:1 g:1 e:2"),
    ("h f a d", "e:1 b:1 c:1 g:2*"),
]


def _lists():
    ranked = {}
    for src, dst, score in sorted(expected_edges(), key=lambda e: (e[0], -e[2], e[1])):
        ranked.setdefault(src, []).append(dst)
    return ranked


def test_walk_cases_with_unshuffled_pool():
    lists = _lists()
    for seeds_text, expected in CASES:
        seeds = [NAMES.index(x) for x in seeds_text.split()] or [0, 1]
        per = {s: [d for d in lists.get(s, []) if d not in seeds][:5] for s in set(seeds) if s in lists}
        picks = continue_query(seeds, per, lambda: list(range(8)), 5, 2, 2)
        text = " ".join(f"{NAMES[i]}:{r}{'*' if o == 'fill' else ''}" for i, o, r in picks)
        assert text == expected, (seeds_text, text)


def assert_follows_rules(seeds, picks, scores, pool, params):
    """Check finished picks (item, origin, round) one by one against the rules of the continuation."""
    seen = set(seeds)
    ranked = {s: sorted(scores.get(s, {}), key=lambda d: (-scores[s][d], d)) for s in seeds}
    for n, (item, origin, rnd) in enumerate(picks):
        assert item not in seen
        if origin == "cooc":  # some seed has it as its best neighbour not yet seen
            assert any(next((d for d in best if d not in seen), None) == item for best in ranked.values())
        else:  # the first pool item not yet seen
            assert next(d for d in pool if d not in seen) == item
        assert n == 0 or rnd >= picks[n - 1][2]
        seen.add(item)
    for rnd in {r for _, _, r in picks}:
        origins = [o for _, o, r in picks if r == rnd]
        assert len(set(origins)) == 1  # the pool only helps in rounds without neighbours
        assert len(origins) <= params.batch * (len(seeds) if origins[0] == "cooc" else 1)
    newest = seeds[-params.window:][::-1]
    opening = [i for i, o, r in picks if o == "cooc" and r == 1]
    if opening:  # the newest seed with a free neighbour speaks first
        free = [next((d for d in ranked[s] if d not in seeds), None) for s in newest]
        assert opening[0] == next(d for d in free if d is not None)
    assert len(picks) <= params.k
    if len(picks) < params.k:  # short only when nothing is left
        assert seen >= set(pool) and all(seen >= set(best) for best in ranked.values())


def test_spark_continuation_follows_the_rules(spark):
    params = Params(k=6, window=2, batch=2, cold_seeds=2, pool_size=8)
    queries = spark.createDataFrame(
        [(10, [2, 0]), (11, [7]), (12, [3, 5, 7]), (13, []), (14, [7, 7, 0, 3]), (15, [0, 0]), (16, [42])],
        "pid long, seeds array<int>",
    )
    edges = spark.createDataFrame(sorted(expected_edges()), "src int, dst int, score long")
    got = {}
    for r in R.recommend(queries, edges, 8, params).collect():
        got.setdefault(r.pid, []).append((r.rank, r.idx, r.origin, r.round))
    scores = {}
    for s, d, v in expected_edges():
        scores.setdefault(s, {})[d] = v
    from seqrec.operators.walk import pool_order

    for row in queries.collect():
        pool = pool_order(row.pid, 8, params.seed)
        seeds = list(row.seeds) or pool[: params.cold_seeds]
        ranked = sorted(got.get(row.pid, []))
        assert_follows_rules(seeds, [(i, o, r) for _, i, o, r in ranked], scores, pool, params)
        assert [rank for rank, *_ in ranked] == list(range(1, len(ranked) + 1))
