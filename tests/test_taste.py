"""Recommendations by title, and the graph that forgets, on a few playlists made up for the tests."""

import datetime as dt

import pytest

from seqrec.plans import taste
from seqrec.sources.playlists import CHALLENGE, PLAYLISTS
from tests.fixtures import STAMP, corpus, entry


def test_titles_match_whatever_their_case_and_spaces(spark, tmp_path):
    rows = [("Summer  Hits", "ab"), (" summer hits", "bc"), ("SUMMER HITS ☀", "d"), ("summer\thits", "bb"), ("", "e"), (None, "e")]
    lists = [(i, "slice.0.json", n, False, STAMP, 0, None, [entry(p, t) for p, t in enumerate(ts)]) for i, (n, ts) in enumerate(rows)]
    spark.createDataFrame(lists + lists[:1], PLAYLISTS).write.parquet(f"{tmp_path}/playlists.parquet")
    asked = [(10, "Summer Hits ", "b"), (11, "summer hits", ""), (12, None, ""), (13, "winter", ""), (14, "  ", "")]
    spark.createDataFrame([(p, n, len(t), 1, 1, [entry(0, x) for x in t]) for p, n, t in asked], CHALLENGE).write.parquet(
        f"{tmp_path}/challenge_playlists.parquet")
    found = sorted((r.pid, r.rank, r.track_uri, r.playlists) for r in taste.recommend_by_title(spark, str(tmp_path)).collect())
    assert found == [(10, 1, "track:a", 1), (10, 2, "track:c", 1),
                     (11, 1, "track:b", 3), (11, 2, "track:a", 1), (11, 3, "track:c", 1)]


@pytest.mark.parametrize("dated", [True, False])
def test_pairs_halve_with_their_age(spark, tmp_path, dated):
    corpus(spark).write.parquet(f"{tmp_path}/playlists.parquet")
    day = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc)
    times = [(2, "track:c", day), (2, "track:c", day + dt.timedelta(days=400)), (2, "track:g", day + dt.timedelta(days=35)),
             (2, "track:b", None), (99, "track:z", day - dt.timedelta(days=330))]
    spark.createDataFrame(times if dated else [], "pid long, track_uri string, added_at timestamp").write.parquet(
        f"{tmp_path}/playlist_additions.parquet")
    out = str(tmp_path / "graphs")
    recent = {(r.src, r.dst): r.score for r in taste.build_recency_graph(spark, str(tmp_path), out=out).collect()}
    plain = {(r.src, r.dst): r.score for r in spark.read.parquet(f"{out}/plain").collect()}
    assert recent.keys() == plain.keys() and all(recent[e] <= plain[e] for e in plain)
    # c, g in playlist 2: together 365 days before the last addition
    assert recent[0, 6] == pytest.approx(2 if dated else 4)
    # d, e: never dated, so as old as the first addition, 730 days
    assert recent[3, 4] == pytest.approx(1 if dated else 4)
