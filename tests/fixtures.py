"""A small hand-traced playlist dump (made up for the tests) and its expected vocabulary and graph."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from seqrec.sources.playlists import PLAYLISTS

STAMP = dt.datetime(2017, 5, 1, tzinfo=dt.timezone.utc)


def entry(pos: int, item: str) -> tuple:
    return (pos, f"track:{item}", f"Song {item}", f"artist:{item}", f"Artist {item}", f"album:{item}", f"Album {item}", 1000)


def corpus(spark: SparkSession) -> DataFrame:
    """Five playlists: a frame limit, gaps and a repeat, a short frame, a single item, an empty list.

    Playlist 1 is stored out of order; a copy of playlist 0 in a non-slice file
    must be ignored.
    """
    rows = [
        (0, "slice.0-4.json", [entry(i, x) for i, x in enumerate("abcdef")]),
        (1, "slice.0-4.json", [entry(9, "a"), entry(0, "c"), entry(5, "c"), entry(2, "b")]),
        (2, "slice.0-4.json", [entry(0, "c"), entry(1, "g"), entry(2, "b")]),
        (3, "slice.0-4.json", [entry(0, "h")]),
        (4, "slice.0-4.json", []),
        (0, "samples.0.json", [entry(i, x) for i, x in enumerate("abcdef")]),
    ]
    data = [(pid, f, "mix", False, STAMP, 1, None, tracks) for pid, f, tracks in rows]
    return spark.createDataFrame(data, PLAYLISTS)


VOCAB = {"c": (0, 4), "b": (1, 3), "a": (2, 2), "d": (3, 1), "e": (4, 1), "f": (5, 1), "g": (6, 1), "h": (7, 1)}

# Expected edges by source, best first: dst:score.
EDGES = {
    "c": "b:7 a:6 d:4 g:4 c:3 e:3 f:2",
    "b": "c:8 a:3 d:3 e:2 f:1",
    "a": "b:4 c:3 d:2 e:1",
    "d": "e:4 f:3",
    "e": "f:4",
    "g": "b:4",
}


def expected_edges() -> set[tuple[int, int, int]]:
    out = set()
    for src, text in EDGES.items():
        for part in text.split():
            dst, score = part.split(":")
            out.add((VOCAB[src][0], VOCAB[dst][0], int(score)))
    return out
