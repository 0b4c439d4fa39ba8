"""Unnesting playlists into occurrence rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqrec.params import LEVELS


def entry_fields(*fields: str) -> Column:
    """``array<struct>`` of only the named entry fields, in entry order.

    Built from the per-field arrays (``tracks.<field>``), so the Parquet scan
    reads just those nested columns instead of whole entries.
    """
    return F.arrays_zip(*[F.col(f"tracks.{f}").alias(f) for f in fields])


def entries(playlists: DataFrame, *fields: str) -> DataFrame:
    """One row per entry of every playlist: ``pid`` plus the named entry fields.

    Empty track lists give no rows. Repeated rows and duplicate entries are
    kept.
    """
    exploded = playlists.select("pid", F.explode(entry_fields(*fields)).alias("e"))
    return exploded.select("pid", *[F.col(f"e.{f}").alias(f) for f in fields])


def occurrences(playlists: DataFrame, levels: Sequence[str] = LEVELS, names: bool = True) -> DataFrame:
    """One row per entry and level whose URI is not NULL.

    Columns ``pid, pos, level, uri, name``; the name may be NULL and is kept
    exactly as stored. With ``names=False`` the name column is NULL and the
    name fields are not read at all.
    """
    per_level = F.array(
        *[
            F.struct(
                F.lit(level).alias("level"),
                F.col(f"e.{level}_uri").alias("uri"),
                (F.col(f"e.{level}_name") if names else F.lit(None).cast("string")).alias("name"),
            )
            for level in levels
        ]
    )
    kinds = ("uri", "name") if names else ("uri",)
    fields = ["pos"] + [f"{level}_{kind}" for level in levels for kind in kinds]
    exploded = playlists.select("pid", F.explode(entry_fields(*fields)).alias("e"))
    unpivoted = exploded.select("pid", F.col("e.pos").alias("pos"), F.inline(per_level))
    return unpivoted.where(F.col("uri").isNotNull())


def level_occurrences(playlists: DataFrame, level: str) -> DataFrame:
    """``pid, pos, uri`` for one level, NULL URIs dropped."""
    rows = entries(playlists, "pos", f"{level}_uri")
    return rows.select("pid", "pos", F.col(f"{level}_uri").alias("uri")).where(F.col("uri").isNotNull())
