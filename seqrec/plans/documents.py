"""Jobs on a folder of raw slice documents, before there is a table of playlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.functions.columns import SLICE_PREFIX
from seqrec.operators.stats import sql_view
from seqrec.sources.playlists import PLAYLISTS, TRACK, broken_documents, read_sound_documents


def query_slice_documents(
    spark: SparkSession, documents: str, query: str, quarantine: str, prefix: str = SLICE_PREFIX
) -> DataFrame:
    """The result of ``query``, any SELECT over ``Playlist``, on the documents of a folder.

    ``Playlist`` has one row per entry: the playlist's ``pid`` and the entry's
    fields; the scan reads only those that the query uses. Documents are the files
    whose names start with ``prefix`` and end with ``.json``, ignoring case. The
    names of broken ones are written to ``quarantine``; they add no row.
    """
    broken_documents(spark, documents, prefix).write.mode("overwrite").parquet(quarantine)
    entries = read_sound_documents(spark, documents, prefix).select("pid", F.explode("tracks").alias("e"))
    return sql_view(entries.select("pid", *[F.col(f"e.{f.name}").alias(f.name) for f in TRACK]), "Playlist", query)


def import_slice_documents(spark: SparkSession, documents: str, folder: str, prefix: str = SLICE_PREFIX) -> DataFrame:
    """Write the documents of a folder as ``playlists.parquet`` in ``folder``, which all other jobs read.

    Whatever ``prefix`` names the documents, the table calls them ``slice...``.
    Returns the table; ``broken_documents`` beside it names the documents left out.
    """
    broken_documents(spark, documents, prefix).write.mode("overwrite").parquet(f"{folder}/broken_documents")
    named = F.concat(F.lit(SLICE_PREFIX), F.expr(f"substring(slice_file, {len(prefix) + 1})"))
    rows = read_sound_documents(spark, documents, prefix).withColumn("slice_file", named)
    rows.write.mode("overwrite").parquet(f"{folder}/playlists.parquet")
    return spark.read.schema(PLAYLISTS).parquet(f"{folder}/playlists.parquet")
