"""Raw slice documents, file selection and the exchanged file formats."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from seqrec.functions.columns import parse_index_list
from seqrec.sources.playlists import list_source_files, read_slice_documents, slice_rows


def _write(folder, name, playlists):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        json.dump({"info": {"note": "made up for the test"}, "playlists": playlists}, f, indent=2)


def test_slice_documents_read_with_fixed_schema(spark):
    folder = tempfile.mkdtemp(prefix="slices-")
    track = {"pos": 0, "track_uri": "track:x", "track_name": "Ünïcode 曲 🎵", "artist_uri": "artist:y",
             "artist_name": "Y", "album_uri": "album:z", "album_name": "Z", "duration_ms": 1}
    _write(folder, "slice.0-1.json", [{"pid": 0, "name": "a", "tracks": [track]}, {"pid": 1, "tracks": []}])
    _write(folder, "SLICE.2-3.JSON", [{"pid": 2, "name": "b", "tracks": [track, dict(track, pos=1)]}])
    _write(folder, "samples.0.json", [{"pid": 0, "name": "a", "tracks": [track]}])
    docs = read_slice_documents(spark, folder)
    rows = {(r.pid, r.slice_file, len(r.tracks)) for r in docs.collect()}
    assert rows == {(0, "slice.0-1.json", 1), (1, "slice.0-1.json", 0), (2, "SLICE.2-3.JSON", 2), (0, "samples.0.json", 1)}
    assert {r.pid for r in slice_rows(docs).collect()} == {0, 1, 2}
    names = docs.where("pid = 2").select(F.col("tracks")[0]["track_name"].alias("n")).first().n
    assert names == "Ünïcode 曲 🎵"
    files = {(r.file_name, r.is_slice) for r in list_source_files(spark, folder).collect()}
    assert files == {("slice.0-1.json", True), ("SLICE.2-3.JSON", True), ("samples.0.json", False)}


def test_index_list_parsing(spark):
    df = spark.createDataFrame([("3,1",), ("",), (None,), ("7",)], "s string")
    got = [r.v for r in df.select(parse_index_list("s").alias("v")).collect()]
    assert got == [[3, 1], [], [], [7]]


def test_first_slices_of_raw_documents(spark):
    folder = tempfile.mkdtemp(prefix="slices-")
    for i, name in enumerate(["slice.2.json", "Slice.1.json", "slice.0.json", "notes.json"]):
        _write(folder, name, [{"pid": i, "tracks": []}])
    from seqrec.sources.playlists import read_first_slices

    got = sorted(r.slice_file for r in read_first_slices(spark, folder, 2).collect())
    # Code-point order puts upper case first.
    assert got == ["Slice.1.json", "slice.0.json"]


def test_sql_view_over_occurrences(spark):
    from seqrec.operators.stats import sql_view

    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "pid long, uri string")
    got = sql_view(df, "occ_test", "SELECT uri, count(*) AS n FROM occ_test GROUP BY uri ORDER BY uri").collect()
    assert [(r.uri, r.n) for r in got] == [("a", 2), ("b", 1)]


def test_graph_from_raw_documents_equals_graph_from_table(spark):
    from seqrec.plans.dump import Dump
    from tests.fixtures import corpus

    table = corpus(spark)
    folder = tempfile.mkdtemp(prefix="slices-")
    by_file = {}
    for r in table.collect():
        tracks = [t.asDict() for t in r.tracks]
        by_file.setdefault(r.slice_file, []).append({"pid": r.pid, "name": r.name, "tracks": tracks})
    for name, playlists in by_file.items():
        _write(folder, name, playlists)
    from_docs = Dump(spark, "unused", playlists=read_slice_documents(spark, folder)).graph("track")
    from_table = Dump(spark, "unused", playlists=table).graph("track")
    assert sorted(from_docs.collect()) == sorted(from_table.collect())


def test_index_list_format_parse_round_trip(spark):
    from seqrec.functions.columns import format_index_list

    lists = [[], [0], [5, 3, 5], list(range(40)), [2147483647]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "i int, v array<int>")
    back = df.select("i", parse_index_list(format_index_list("v")).alias("w")).orderBy("i").collect()
    assert [r.w for r in back] == lists


def test_truncated_slice_document_raises(spark, tmp_path):
    """The second document is cut short on purpose."""
    import pytest
    from seqrec.sources.playlists import read_slice_documents

    (tmp_path / "slice.0-0.json").write_text('{"playlists": [{"pid": 0, "tracks": []}]}')
    assert read_slice_documents(spark, str(tmp_path)).count() == 1
    (tmp_path / "slice.1-1.json").write_text('{"playlists": [{"pid": 1, "tra')
    with pytest.raises(Exception, match="slice.1-1.json|MALFORMED|FAILED_READ_FILE"):
        read_slice_documents(spark, str(tmp_path)).collect()


def test_rows_a_few_microseconds_apart_are_no_repeats(spark):
    from seqrec.operators.stats import row_defects
    from seqrec.sources.playlists import PLAYLISTS

    rows = spark.createDataFrame([], PLAYLISTS).union(spark.sql(
        "SELECT 1L, 'slice.json', 'n', false, timestamp_micros(1500000000000000 + 100 * id), 0L, null, array() FROM range(2)"))
    assert row_defects(rows).select("digest").distinct().count() == 2
