"""Descriptive statistics and data checks over the playlist dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqrec.functions.columns import is_slice_name
from seqrec.operators.occurrences import entry_fields

# Columns of a playlists row that make two rows identical.
PLAYLIST_COLUMNS = ["pid", "slice_file", "name", "collaborative", "modified_at", "num_followers", "description", "tracks"]


def source_files(playlists: DataFrame) -> DataFrame:
    """``slice_file, is_slice, rows, playlists`` per distinct source file."""
    per = playlists.groupBy("slice_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("pid").alias("playlists")
    )
    return per.select("slice_file", is_slice_name("slice_file").alias("is_slice"), "rows", "playlists")


def first_files(files: DataFrame, n: int) -> DataFrame:
    """``slice_file, file_rank, rows``: the first ``n`` files by name (code-point order).

    The top ``n`` is taken per partition before one small final sort.
    """
    top = files.orderBy("slice_file").limit(n)
    w = Window.orderBy("slice_file")
    return top.select("slice_file", F.row_number().over(w).cast("int").alias("file_rank"), "rows")


def catalog_statistics(slices: DataFrame) -> DataFrame:
    """One row sizing the dump: files, rows, playlists, empty rows, entries, distinct items."""
    fields = entry_fields("track_uri", "artist_uri", "album_uri")
    rows = slices.select("slice_file", "pid", F.posexplode_outer(fields).alias("at", "e"))
    return rows.agg(
        F.count_distinct("slice_file").alias("slice_files"),
        F.count(F.when(F.col("at").isNull() | (F.col("at") == 0), 1)).alias("rows"),
        F.count_distinct("pid").alias("playlists"),
        F.count(F.when(F.col("e").isNull(), 1)).alias("empty_rows"),
        F.count("e").alias("entries"),
        F.count_distinct("e.track_uri").alias("tracks"),
        F.count_distinct("e.artist_uri").alias("artists"),
        F.count_distinct("e.album_uri").alias("albums"),
    )


def row_defects(playlists: DataFrame) -> DataFrame:
    """Per row: its file, a SHA-256 digest of the whole row and its entry-level defects.

    Entry-level figures are computed inside each row with array functions (no
    shuffle). ``dups`` counts entries equal to an earlier entry in pos and
    non-NULL track URI; ``shared`` counts positions holding two or more
    distinct non-NULL track URIs.
    """
    known = F.filter("tracks", lambda e: e["track_uri"].isNotNull())
    pairs = F.array_distinct(F.transform(known, lambda e: F.struct(e["pos"].alias("p"), e["track_uri"].alias("u"))))
    # One pass over the sorted positions of the distinct pairs: a position held
    # by two URIs appears next to itself. The lambda reads only its
    # accumulator, so the sorted array is built once per row.
    positions = F.array_sort(F.transform(pairs, lambda x: x["p"]))
    start = F.struct(
        F.lit(None).cast("long").alias("prev"), F.lit(None).cast("long").alias("last"), F.lit(0).alias("n")
    )

    def step(acc, p):
        repeat = (p == acc["prev"]) & (acc["last"].isNull() | (p != acc["last"]))
        return F.struct(
            p.alias("prev"),
            F.when(repeat, p).otherwise(acc["last"]).alias("last"),
            (acc["n"] + F.when(repeat, 1).otherwise(0)).alias("n"),
        )

    shared = F.aggregate(positions, start, step, lambda acc: acc["n"])
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in PLAYLIST_COLUMNS]), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}), 256)
    return playlists.select(
        "slice_file",
        digest.alias("digest"),
        (F.size("tracks") == 0).cast("long").alias("empty"),
        F.size(F.filter("tracks", lambda e: e["track_uri"].isNull())).cast("long").alias("null_uri"),
        (F.size(known) - F.size(pairs)).cast("long").alias("dups"),
        shared.cast("long").alias("shared"),
    )


def defects_per_file(figures: DataFrame) -> DataFrame:
    """Per file: rows, empty_rows, null_uri, duplicate_entries, shared_pos, repeated_rows.

    Repeated rows are found by grouping on the row digest, so only digests are
    shuffled; every copy is still examined for entry-level defects.
    """
    per_digest = figures.groupBy("slice_file", "digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum("empty").alias("empty"),
        F.sum("null_uri").alias("null_uri"),
        F.sum("dups").alias("dups"),
        F.sum("shared").alias("shared"),
    )
    per_file = per_digest.groupBy("slice_file").agg(
        F.sum("copies").alias("rows"),
        F.sum("empty").alias("empty_rows"),
        F.sum("null_uri").alias("null_uri"),
        F.sum("dups").alias("duplicate_entries"),
        F.sum("shared").alias("shared_pos"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
    )
    counts = ["rows", "empty_rows", "null_uri", "duplicate_entries", "shared_pos", "repeated_rows"]
    return per_file.select(
        "slice_file",
        is_slice_name("slice_file").alias("is_slice"),
        *[F.col(c).cast("long") for c in counts],
    )


def file_defects(playlists: DataFrame) -> DataFrame:
    """Per source file defect counts (see :func:`defects_per_file`)."""
    return defects_per_file(row_defects(playlists))


def latest_versions(slices: DataFrame) -> DataFrame:
    """``pid, slice_file, modified_at, num_entries`` of each playlist's newest row.

    Newest is the greatest ``modified_at`` (NULL oldest), then the greatest
    file name. One partial aggregate per pid; no window over all rows.
    """
    version = F.struct(
        F.col("modified_at").isNotNull().alias("dated"),
        F.col("modified_at").alias("modified_at"),
        F.col("slice_file").alias("slice_file"),
        F.size("tracks").alias("num_entries"),
    )
    newest = slices.groupBy("pid").agg(F.max(version).alias("v"))
    return newest.select("pid", "v.slice_file", "v.modified_at", F.col("v.num_entries").cast("int").alias("num_entries"))


def top_per_group(counts: DataFrame, group: str, item: str, value: str, n: int) -> DataFrame:
    """``group, rank, item, value``: the ``n`` largest values per group, ties by item."""
    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(item).asc())
    ranked = counts.select(group, item, value, F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= n).select(group, F.col("rank").cast("int"), item, value)


def sql_view(df: DataFrame, view: str, query: str) -> DataFrame:
    """Register ``df`` as a temporary view and run a SQL query over it.

    Catalyst plans the SQL like the equivalent DataFrame calls, so pushdown and
    pruning apply to the view's source.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query)
