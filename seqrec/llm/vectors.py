"""Stored vectors: which rows of a table hold a usable one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows of ``rows`` whose ``column`` holds a vector of the table's usual length.

    Left out are null and empty vectors, those with a null or non-finite entry, and
    those of another length than most have (of equally common lengths, the longer counts).
    """
    sound = rows.where(F.size(column) > 0).where(F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    usual = (sound.groupBy(F.size(column).alias("length")).count()
             .orderBy(F.desc("count"), F.desc("length")).first())
    return sound.where(F.size(column) == (usual["length"] if usual else 0))
