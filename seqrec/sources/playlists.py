"""Readers for the playlist dump.

The dump arrives either as a table with one row per playlist and the file it
came from (``playlists``), or as the raw slice documents: one multi-line JSON
object per file holding a ``playlists`` array. All readers return the same
columns. Jobs read the table; ``plans.documents`` turns documents into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqrec.functions.columns import SLICE_PREFIX, SLICE_SUFFIX, is_slice_name

TRACK = T.StructType(
    [
        T.StructField("pos", T.LongType()),
        T.StructField("track_uri", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_uri", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("album_uri", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
    ]
)

PLAYLIST_FIELDS = [
    T.StructField("pid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("collaborative", T.BooleanType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("num_followers", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("tracks", T.ArrayType(TRACK)),
]

# Schema of the playlists table: the slice document's playlist plus its file.
PLAYLISTS = T.StructType(PLAYLIST_FIELDS[:1] + [T.StructField("slice_file", T.StringType())] + PLAYLIST_FIELDS[1:])

# Schema of one slice document.
SLICE_DOCUMENT = T.StructType([T.StructField("playlists", T.ArrayType(T.StructType(PLAYLIST_FIELDS)))])

CHALLENGE = T.StructType(
    [
        T.StructField("pid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("num_samples", T.IntegerType()),
        T.StructField("num_holdouts", T.IntegerType()),
        T.StructField("num_tracks", T.IntegerType()),
        T.StructField("tracks", T.ArrayType(TRACK)),
    ]
)

HOLDOUTS = T.StructType(
    [
        T.StructField("pid", T.LongType()),
        T.StructField("pos", T.LongType()),
        T.StructField("track_uri", T.StringType()),
        T.StructField("artist_uri", T.StringType()),
        T.StructField("album_uri", T.StringType()),
    ]
)


def read_playlists(spark: SparkSession, path: str) -> DataFrame:
    """Read the playlists table (Parquet) with its fixed schema."""
    return spark.read.schema(PLAYLISTS).parquet(path)


def read_challenge(spark: SparkSession, path: str) -> DataFrame:
    """Read the partial playlists to continue."""
    return spark.read.schema(CHALLENGE).parquet(path)


def read_holdouts(spark: SparkSession, path: str) -> DataFrame:
    """Read the hidden tracks of the partial playlists."""
    return spark.read.schema(HOLDOUTS).parquet(path)


def _documents(spark: SparkSession, paths: str | list[str], mode: str, prefix: str | None) -> DataFrame:
    """One row per document: its name, its playlists and, if it is not sound, its text in ``_broken``.

    With a ``prefix``, other files than its slices are not opened.
    """
    schema = T.StructType(SLICE_DOCUMENT.fields + [T.StructField("_broken", T.StringType())])
    reader = spark.read.schema(schema).option("multiLine", True).option("mode", mode).option("columnNameOfCorruptRecord", "_broken")
    if prefix is not None:
        reader = reader.option("pathGlobFilter", slice_glob(prefix))
    return reader.json(paths).select(_file_name().alias("slice_file"), "playlists", "_broken")


def _file_name() -> Column:
    """The name of a row's file as stored; Spark gives it URL-encoded, but for plus signs."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def slice_glob(prefix: str = SLICE_PREFIX) -> str:
    """A file name pattern for the slices of a prefix, in upper or lower case."""
    def either_case(text: str) -> str:
        return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else f"\\{c}" if c in "*?[]{}\\" else c for c in text)

    return f"{either_case(prefix)}*{either_case(SLICE_SUFFIX)}"


def _playlist_rows(documents: DataFrame) -> DataFrame:
    exploded = documents.select("slice_file", F.explode("playlists").alias("p"))
    return exploded.select(
        F.col("p.pid").alias("pid"),
        F.col("slice_file"),
        *[F.col(f"p.{f.name}").alias(f.name) for f in PLAYLIST_FIELDS[1:]],
    )


def read_slice_documents(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read raw slice documents into the playlists table's columns.

    Every file is one multi-line JSON object; the schema is fixed, so no file
    is inferred. ``slice_file`` is the file's base name as stored. A file that is
    not valid JSON raises an error that names it; none is left out silently.
    """
    return _playlist_rows(_documents(spark, paths, "FAILFAST", None))


def read_sound_documents(spark: SparkSession, folder: str, prefix: str = SLICE_PREFIX) -> DataFrame:
    """As :func:`read_slice_documents`, for the slices named by ``prefix``, without the broken ones.

    A broken document adds no row, not even from its readable part;
    :func:`broken_documents` names it.
    """
    return _playlist_rows(_documents(spark, folder, "PERMISSIVE", prefix).where("_broken IS NULL"))


def broken_documents(spark: SparkSession, folder: str, prefix: str = SLICE_PREFIX) -> DataFrame:
    """``slice_file`` of each slice that is not complete JSON of the known form. Spark does not list empty files."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", slice_glob(prefix)).load(folder)
    # Spark parses a document only if the query uses something in it; the size always fits
    parsed = _documents(spark, folder, "PERMISSIVE", prefix).where("coalesce(size(playlists), 0) > -2")
    sound = parsed.where("_broken IS NULL").select("slice_file")
    return files.select(_file_name().alias("slice_file")).join(sound, "slice_file", "left_anti")


def list_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file in ``folder`` (not its contents): ``path``, ``file_name``, ``is_slice``.

    Listing uses the ``binaryFile`` source with the content column pruned, so
    only the file index is touched.
    """
    listing = spark.read.format("binaryFile").load(folder).select("path")
    name = F.element_at(F.split("path", "/"), -1)
    return listing.select("path", name.alias("file_name"), is_slice_name(name).alias("is_slice"))


def slice_rows(playlists: DataFrame) -> DataFrame:
    """Rows that come from slice files; copies in other files are ignored."""
    return playlists.where(is_slice_name("slice_file"))


def read_first_slices(spark: SparkSession, folder: str, n: int) -> DataFrame:
    """Read only the first ``n`` slice documents of ``folder`` in name order (a development sample).

    The listing is distributed; only the ``n`` chosen paths reach the driver,
    to be handed to the reader.
    """
    files = list_source_files(spark, folder).where("is_slice")
    chosen = [r.path for r in files.orderBy("file_name").limit(n).select("path").collect()]
    return read_slice_documents(spark, chosen)
