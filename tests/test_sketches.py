"""Bounded-memory estimates stay within their stated error of the exact figures."""

from seqrec.operators import sketches as K
from seqrec.plans import jobs, sketches


def test_catalog_counts_within_two_percent(spark, sf001):
    exact = jobs.catalog_statistics(spark, sf001).first()
    est = {r.level: r.distinct_uris for r in sketches.approx_catalog_counts(spark, sf001).collect()}
    for level, true in (("track", exact.tracks), ("artist", exact.artists), ("album", exact.albums)):
        assert abs(est[level] - true) <= 0.02 * true, (level, est[level], true)


def test_heavy_tracks_guarantees(spark, sf001):
    freq = {r.uri: r.freq for r in jobs.item_popularity(spark, sf001).where("level = 'track'").collect()}
    n = sum(freq.values())
    got = {r.track_uri: r.est_freq for r in sketches.approx_heavy_tracks(spark, sf001).collect()}
    for uri, f in freq.items():
        if f >= 0.001 * n:
            assert uri in got, uri
        if f < 0.0005 * n:
            assert uri not in got, uri
    for uri, est in got.items():
        assert abs(est - freq[uri]) <= 0.0005 * n


def test_heavy_hitters_with_few_counters_are_one_sided(spark):
    # A skewed made-up stream: one item holds a third of all rows.
    rows = [("hot",)] * 300 + [(f"x{i % 50}",) for i in range(600)]
    df = spark.createDataFrame(rows, "item string").repartition(4)
    got = {r.item: r.est_freq for r in K.heavy_hitters(df, 0.1, 10).collect()}
    assert "hot" in got and got["hot"] <= 300 and got["hot"] >= 300 - 900 / 11


def test_length_quantiles_rank_window(spark, sf001):
    lengths = sorted(r.length for r in jobs.assemble_sequences(spark, sf001).collect())
    n = len(lengths)
    for r in sketches.approx_length_quantiles(spark, sf001).collect():
        below = sum(1 for x in lengths if x < r.length)
        at_most = sum(1 for x in lengths if x <= r.length)
        assert below < r.q * n + 0.01 * n and at_most >= r.q * n - 0.01 * n, (r.q, r.length)


def test_neighbour_counts_within_five_percent(spark, sf001):
    exact = {r.idx: r.out_degree for r in jobs.neighbour_counts(spark, sf001).where("out_degree > 0").collect()}
    est = {r.idx: r.est_out_degree for r in sketches.approx_neighbour_counts(spark, sf001).collect()}
    assert set(est) == set(exact)
    for idx, true in exact.items():
        assert abs(est[idx] - true) <= 0.05 * true, (idx, est[idx], true)
