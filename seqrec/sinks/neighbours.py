"""The graph stored as ranked neighbour lists, ready for every later continuation.

Rows are bucketed by the item they belong to and hold their rank, so continuations
neither shuffle nor sort the graph again; they read the first ranks and join them with
their seeds. All neighbours are kept, so a list serves queries of any number of seeds.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

COLUMNS = "src int, rank int, dst int, score long"


def _table_name(folder: str) -> str:
    return f"neighbours_{hashlib.md5(folder.rstrip('/').encode()).hexdigest()}"


def write_neighbours(edges: DataFrame, folder: str) -> DataFrame:
    """Store ``src, dst, score`` below ``folder`` by rank, best score first, then smallest ``dst``."""
    spark = edges.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    best = Window.partitionBy("src").orderBy(F.desc("score"), "dst")
    ranked = edges.select("src", F.row_number().over(best).alias("rank"), "dst", F.col("score").cast("long"))
    (ranked.write.mode("overwrite").bucketBy(buckets, "src").sortBy("src", "rank")
     .option("path", f"{folder}/lists").saveAsTable(_table_name(folder)))
    # files do not tell how many buckets they were dealt to
    spark.range(buckets, buckets + 1).write.mode("overwrite").parquet(f"{folder}/buckets")
    return read_neighbours(spark, folder)


def read_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """``src, rank, dst, score`` as stored, also in a session whose catalog has not seen the folder."""
    name = _table_name(folder)
    if not spark.catalog.tableExists(name):
        buckets = spark.read.parquet(f"{folder}/buckets").first()[0]
        place = f"{folder}/lists".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({COLUMNS}) USING parquet CLUSTERED BY (src) SORTED BY (src, rank) "
                  f"INTO {buckets} BUCKETS LOCATION '{place}'")
    return spark.table(name)
