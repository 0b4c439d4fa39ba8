"""Queries and imports on a folder of raw slice documents. The documents are made up, one of them cut short on purpose."""

import json

import pytest

from seqrec.plans import documents, jobs
from seqrec.plans.dump import Dump
from seqrec.sources.playlists import broken_documents, list_source_files
from tests.fixtures import corpus


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = tmp_path_factory.mktemp("documents")
    files = {}
    for r in corpus(spark).collect():
        playlist = {"pid": r.pid, "name": r.name, "tracks": [t.asDict() for t in r.tracks]}
        files.setdefault(r.slice_file, []).append(playlist)
    for name, playlists in files.items():
        (out / f"MPD.{name}").write_text(json.dumps({"playlists": playlists}, indent=1))
    sound = (out / "MPD.slice.0-4.json").read_text()
    (out / "mpd.slice.half [1].json").write_text(sound[:len(sound) // 2])
    (out / "mpd.slice.+.JSON").write_text("[1, ")
    (out / "mpd.slice.other.json.tmp").write_text(sound)
    return str(out)


def test_any_select_runs_over_sound_documents(spark, folder, tmp_path):
    query = "SELECT track_uri, count(*) AS n FROM Playlist WHERE pos < 3 GROUP BY track_uri"
    found = documents.query_slice_documents(spark, folder, query, str(tmp_path / "q"), "mpd.slice")
    assert {r.track_uri: r.n for r in found.collect()} == {
        "track:a": 1, "track:b": 3, "track:c": 3, "track:g": 1, "track:h": 1}
    assert {r.slice_file for r in spark.read.parquet(str(tmp_path / "q")).collect()} == {"mpd.slice.half [1].json", "mpd.slice.+.JSON"}


def test_imported_documents_give_the_same_graph_as_the_table(spark, folder, tmp_path):
    documents.import_slice_documents(spark, folder, str(tmp_path), "mpd.slice")
    assert sorted(jobs.build_track_graph(spark, str(tmp_path)).collect()) == sorted(Dump(spark, "", playlists=corpus(spark)).graph().collect())
    assert spark.read.parquet(f"{tmp_path}/broken_documents").count() == 2


def test_names_without_a_match(spark, folder):
    assert broken_documents(spark, folder, "mpd.slice.0").count() == 0
    assert list_source_files(spark, folder).where("is_slice").count() == 0
