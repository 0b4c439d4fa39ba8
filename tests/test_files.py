"""Stored files: the submission file's layout and the keyed version table's upserts."""

import glob
import os
import tempfile

from seqrec.plans import jobs
from seqrec.sinks.tables import KeyedTable


def test_submission_file_layout(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="submission-"), "file")
    lines = jobs.export_submission(spark, sf0001, out)
    parts = [p for p in glob.glob(os.path.join(out, "part-*")) if os.path.getsize(p) > 0]
    assert len(parts) == 1
    with open(parts[0], "rb") as f:
        raw = f.read()
    rows = raw.split(b"\r\n")
    assert rows[-1] == b""
    rows = [r.decode("utf-8") for r in rows[:-1]]
    assert rows[0] == "team_info,main,demo,demo@example.invalid"
    pids = [int(r.split(",")[0]) for r in rows[1:]]
    assert pids == sorted(pids)
    assert all(len(r.split(",")) == 501 for r in rows[1:])
    assert len(rows) == lines.count()


def test_latest_versions_rerun_changes_nothing(spark, sf0001):
    table = os.path.join(tempfile.mkdtemp(prefix="versions-"), "table")
    first = sorted(jobs.latest_playlist_versions(spark, sf0001, table).collect())
    files_before = sorted(glob.glob(os.path.join(table, "*.parquet")))
    second = sorted(jobs.latest_playlist_versions(spark, sf0001, table).collect())
    assert first == second
    store = KeyedTable(spark, table, key="pid")
    rows = spark.read.parquet(table)
    assert rows.count() == len(first)  # the rerun appended no rows
    assert sorted(store.read().collect()) == first
    assert files_before


def test_submission_parts_concatenate_to_the_file(spark, sf0001):
    from seqrec.sinks.files import write_submission

    lines = jobs.export_submission(spark, sf0001)
    out = os.path.join(tempfile.mkdtemp(prefix="submission-parts-"), "file")
    write_submission(lines, out, single_file=False)
    data = b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(out, "part-*"))))
    rows = data.decode("utf-8").split("\r\n")[:-1]
    assert rows[0].startswith("team_info,")
    assert rows[1:] == [r.line for r in lines.where("ord >= 0").orderBy("ord").collect()]
