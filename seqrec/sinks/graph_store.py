"""A stored co-occurrence graph that new sequences join and old ones leave.

The store keeps each sequence beside the summed scores, so that what a sequence gave
to the graph can be taken out again. A change reads and writes only the parts it
touches: edges are partitioned by ranges of their source, sequences by the batch they
came with and a hash of their id, and Spark's partition overwrite replaces whole
partitions.

Changes are safe to repeat. A batch that is stored adds nothing, an id that is gone
takes nothing away, and a change that was interrupted is completed by the next one: new
partitions are first written beside the store, then copied into it, and copying them
again does no harm. One writer at a time; readers should not read during a change.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.operators.graph import pairs_by_distance
from seqrec.session import cut_lineage

#: Columns of each table, and those it is partitioned by.
SCHEMAS = {
    "edges": "src int, dst int, score long, src_range int",
    "sequences": "pid long, items array<int>, batch string, bucket int",
    "log": "change string, step string",
}
PARTITIONS = {"edges": ["src_range"], "sequences": ["batch", "bucket"]}
#: Edges that a task sums up or sorts, whatever the size of the graph.
TASK_EDGES = 1_000_000


def scores(sequences: DataFrame, weights: Sequence[int]) -> DataFrame:
    """``src, dst, score`` of every pair in ``sequences``, not summed up yet: a change sums them with the stored ones."""
    return pairs_by_distance(sequences, weights, []).select(
        F.col("src").cast("int"), F.col("dst").cast("int"), F.col("weight").cast("long").alias("score"))


def dealt_in_order(edges: DataFrame, rows: int) -> DataFrame:
    """``edges`` dealt over tasks by source range, source and target; ``rows`` is their number."""
    return edges.repartitionByRange(1 + rows // TASK_EDGES, "src_range", "src", "dst")


class GraphStore:
    """The graph below ``path``; ``weights`` are the scores of an item 1, 2, ... places after another.

    ``range_size`` items share an edge partition, and the ids of a batch fall into ``buckets``
    partitions; both must stay the same for one store.
    """

    def __init__(self, spark: SparkSession, path: str, weights: Sequence[int], range_size: int = 10_000, buckets: int = 16):
        self.spark, self.path, self.weights = spark, path.rstrip("/"), weights
        self.range_size, self.buckets = range_size, buckets

    def edges(self) -> DataFrame:
        """``src, dst, score`` of every pair with a positive score."""
        return self._read("edges").where("score > 0").select("src", "dst", "score")

    def sequences(self) -> DataFrame:
        """``pid, items`` of every stored sequence."""
        return self._read("sequences").where("items IS NOT NULL").select("pid", "items")

    def add(self, sequences: DataFrame, batch: str) -> None:
        """Add the pairs of ``sequences`` (``pid, items``), unless this batch is stored already."""
        self._complete()
        if not self._read("sequences").where(F.col("batch") == batch).isEmpty():
            return
        bucket = F.pmod(F.xxhash64("pid"), F.lit(self.buckets)).cast("int")
        rows = cut_lineage(sequences.select("pid", "items", F.lit(batch).alias("batch"), bucket.alias("bucket")))
        self._change(rows, scores(rows, self.weights))

    def withdraw(self, pids: DataFrame) -> None:
        """Take out every stored sequence whose ``pid`` is in ``pids``, and what it gave to the graph."""
        self._complete()
        stored, wanted = self._read("sequences").where("items IS NOT NULL"), pids.select("pid").distinct()
        gone = cut_lineage(stored.join(wanted, "pid", "left_semi"))
        if gone.isEmpty():
            return
        # one row per stored partition at most
        touched = F.broadcast(gone.select("batch", "bucket").distinct())
        kept = stored.join(touched, ["batch", "bucket"], "left_semi").join(wanted, "pid", "left_anti")
        taken = scores(gone, self.weights).withColumn("score", -F.col("score"))
        self._change(kept.unionByName(touched, allowMissingColumns=True), taken)

    def _read(self, table: str, folder: str | None = None) -> DataFrame:
        try:
            return self.spark.read.schema(SCHEMAS[table]).parquet(f"{folder or self.path}/{table}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], SCHEMAS[table])

    def _change(self, sequences: DataFrame, edges: DataFrame) -> None:
        """Replace the partitions of ``sequences`` and add ``edges``, in which pairs may repeat, to the stored scores.

        Every touched partition gets a row without items or score, for one that has
        nothing else would not be replaced.
        """
        change = uuid.uuid4().hex
        beside = f"{self.path}/changes/{change}"
        added = edges.withColumn("src_range", F.floor(F.col("src") / self.range_size).cast("int"))
        ranges = added.select("src_range").distinct()
        # one number per range of sources
        old = self._read("edges").where(F.col("src_range").isin([r.src_range for r in ranges.collect()]))
        marks = ranges.withColumn("score", F.lit(0).cast("long"))
        rows = dealt_in_order(old.unionByName(added).unionByName(marks, allowMissingColumns=True), old.count() + added.count())
        summed = rows.groupBy("src_range", "src", "dst").agg(F.sum("score").alias("score")).where("score > 0 OR src IS NULL")
        (summed.sortWithinPartitions("src_range", "src", "dst")
         .write.partitionBy(*PARTITIONS["edges"]).parquet(f"{beside}/edges"))
        sequences.write.partitionBy(*PARTITIONS["sequences"]).parquet(f"{beside}/sequences")
        self._note(change, "written")
        self._publish(change)

    def _publish(self, change: str) -> None:
        for table, keys in PARTITIONS.items():
            rows = self._read(table, f"{self.path}/changes/{change}")
            if table == "edges":  # small files of many edges would be sorted by one task
                rows = dealt_in_order(rows, rows.count()).sortWithinPartitions("src_range", "src", "dst")
            (rows.write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(f"{self.path}/{table}"))
        self._note(change, "published")

    def _complete(self) -> None:
        """Publish changes that were written in full but not put in place; there is one at most."""
        written = self._read("log").groupBy("change").agg(F.count("*").alias("steps"))
        for row in written.where("steps = 1").collect():
            self._publish(row.change)

    def _note(self, change: str, step: str) -> None:
        self.spark.createDataFrame([(change, step)], SCHEMAS["log"]).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
