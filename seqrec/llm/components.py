"""Connected components of a link table, by alternating star contractions.

Each round points every node's larger neighbours, then its smaller ones, at the
smallest node it knows. The number of rounds grows with the logarithm of the
longest chain. Every round is written to the shared folder, so a lost executor
repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqrec.session import fresh_folder


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Links may repeat, point either way or join a node to itself; a node that has
    only links to itself, or a null end, is left out.
    """
    spark = links.sparkSession
    edges = links.select("a", "b").where("a <> b")
    while True:
        both = edges.union(edges.select("b", "a")).distinct()
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(nearest, "a")
        stars = small.select("a", F.col("m").alias("b")).union(small.where("b <> m").select("b", "m")).distinct()
        stored = fresh_folder(spark, "components")
        stars.write.parquet(stored)
        edges = spark.read.parquet(stored)
        # done when every node points at one centre that points nowhere
        ends = edges.select("a").union(edges.select("b").distinct())
        if ends.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
