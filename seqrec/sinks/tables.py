"""A table keyed by one column whose rows are only ever replaced by newer versions.

Rows are stored as appended Parquet files; reading keeps, per key, the row with
the greatest version. An upsert appends only rows that are new or newer than
what is stored, so rerunning it over the same input appends nothing, and an
older version can never replace a newer one, whatever the arrival order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedTable:
    """Versioned rows under ``path``, keyed by ``key``.

    ``version`` builds a comparable column (for example a struct) from a row;
    the greatest version per key is the current row.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, version=None):
        self.spark = spark
        self.path = path
        self.key = key
        self.version = version or default_version

    def _stored(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def read(self) -> DataFrame:
        """The current row per key."""
        stored = self._stored()
        if stored is None:
            raise FileNotFoundError(f"no rows stored under {self.path}")
        return newest(stored, self.key, self.version)

    def upsert_latest(self, updates: DataFrame) -> None:
        """Append the rows of ``updates`` that are newer than the stored row of their key."""
        candidates = newest(updates, self.key, self.version)
        stored = self._stored()
        if stored is not None:
            current = newest(stored, self.key, self.version)
            current = current.select(self.key, self.version(current).alias("_current"))
            joined = candidates.join(current, self.key, "left")
            candidates = joined.where(
                F.col("_current").isNull() | (self.version(joined) > F.col("_current"))
            ).drop("_current")
        candidates.write.mode("append").parquet(self.path)


def default_version(df: DataFrame) -> Column:
    """Newest playlist version: dated before undated, then ``modified_at``, then file name."""
    return F.struct(
        F.col("modified_at").isNotNull(), F.col("modified_at"), F.col("slice_file"), F.col("num_entries")
    )


def newest(rows: DataFrame, key: str, version) -> DataFrame:
    """The row with the greatest version per key (one partial aggregate per key)."""
    cols = [c for c in rows.columns if c != key]
    best = rows.groupBy(key).agg(
        F.max(F.struct(version(rows).alias("_v"), *[F.col(c) for c in cols])).alias("_best")
    )
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in cols])
