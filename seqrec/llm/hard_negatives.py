"""Mine hard negatives: vectors of another label that score nearly as well as a positive.

Vectors are sorted by label and along a Hilbert curve, so that neighbours in the table
are neighbours in space, and stored as blocks. Every block keeps the least and greatest
label and entry of each dimension, its zone map. With interval arithmetic a zone map
bounds the scores that a block can reach, so each search reads only blocks that may
hold an answer: those of fitting labels that reach the worst score it would still take.

There are two searches, both for the best few scores within a window. The first finds
the positives of each anchor; their scores set the windows of the second, which finds
the negatives. A pass sends ANCHOR_VALUES numbers of anchors to every task and goes
over the blocks once for each search. Tasks return the best few rows per window.

Defined results for odd input: rows without a usable vector (see
``vectors.usable_vectors``), label or id take no part; equal rows count once; rows that
share an id but differ are not each other's positives; ties go to the smaller id; an
anchor without positives, or a positive without negatives, has no rows, and so has an
empty table; extra columns are ignored. Scores are exact up to 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqrec.llm.vectors import usable_vectors
from seqrec.session import fresh_folder

#: Every row whose id is divisible by this is an anchor.
ANCHOR_STEP = 100
#: Positives per anchor, and negatives per positive.
POSITIVES, NEGATIVES = 5, 5
#: A negative scores at least this many percent of its positive, and at most as much.
LEAST_PERCENT = 80
#: Entries are rounded down to 1 / STEPS, so that scores are whole numbers.
STEPS = 256
#: Rows in a block.
BLOCK_ROWS = 512
#: Dimensions of the curve, those that vary most, and bits of each.
CURVE_DIMENSIONS, CURVE_BITS = 16, 3
#: Numbers in the anchors of one pass (64 MB).
ANCHOR_VALUES = 1 << 23
#: Windows compared with a block at a time.
WINDOWS_AT_ONCE = 2048

ENTRY = "vec_id long, label long, vector array<long>"
BLOCK = "labels array<long>, ids array<long>, entries array<long>, low array<long>, high array<long>"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass
class Windows:
    """Searches for scores from ``low`` to ``high``, each for one of the anchors."""

    ids: np.ndarray      #: id of each anchor
    labels: np.ndarray   #: label of each anchor
    vectors: np.ndarray  #: one row an anchor
    anchor: np.ndarray   #: which anchor each window is for
    low: np.ndarray
    high: np.ndarray
    same_label: bool     #: look among rows of the anchor's label, or among all others


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of ``cells`` (0 to 2**bits - 1 per dimension) on a Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    level = 1 << (bits - 1)
    while level > 1:  # undo the turns that the curve makes in each nested cube
        below = level - 1
        for i in range(len(x)):
            turned = (x[i] & level) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for bit in range(1, bits):
        flip ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    place = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(len(x)):
            place = (place << 1) | (((x[i] ^ flip) >> bit) & 1)
    return place


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def in_curve_order(vectors: DataFrame) -> DataFrame:
    """``vectors`` (ENTRY) by label, place on the curve and id."""
    x = F.col("x").cast("double")
    spread = (vectors.select(F.posexplode("vector").alias("at", "x")).groupBy("at")
              .agg(F.avg(x).alias("mean"), F.stddev_pop(x).alias("width"))
              .orderBy(F.desc("width"), "at").limit(CURVE_DIMENSIONS).toPandas())
    at, mean, width = spread["at"].to_numpy(int), spread["mean"].to_numpy(), np.maximum(spread["width"].to_numpy(), 1e-9)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            half = 1 << (CURVE_BITS - 1)
            cells = np.floor((_matrix(batch.column(2))[:, at] - mean) / width * half / 2) + half
            place = curve_places(np.clip(cells, 0, 2 * half - 1), CURVE_BITS)
            yield pa.record_batch([*batch.columns, pa.array(place)], names=[*batch.schema.names, "place"])

    keys = ["label", "place", "vec_id"]  # with the id, even one vector's many copies come apart
    return vectors.mapInArrow(run, f"{ENTRY}, place long").repartitionByRange(*keys).sortWithinPartitions(*keys, "vector")


def blocks(ordered: DataFrame) -> DataFrame:
    """Runs of up to BLOCK_ROWS different rows of ``ordered`` with their zone maps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not len(batch):
                continue
            rows = np.column_stack([batch.column(1).to_numpy(), batch.column(0).to_numpy(), _matrix(batch.column(2))])
            before = np.concatenate([rows[:1] + 1 if last is None else last, rows[:-1]])
            last, rows = rows[-1:], rows[(rows != before).any(1)]
            for a in range(0, len(rows), BLOCK_ROWS):
                part = rows[a:a + BLOCK_ROWS]
                low, high = np.delete(part.min(0), 1), np.delete(part.max(0), 1)
                columns = [part[:, 0], part[:, 1], part[:, 2:].ravel(), low, high]
                yield pa.record_batch([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns],
                                      names=["labels", "ids", "entries", "low", "high"])

    return ordered.select("vec_id", "label", "vector").mapInArrow(run, BLOCK)


def _merge(best: np.ndarray, ids: np.ndarray, window: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
    """Take new scores into the best ones of their windows, in place."""
    met, k = np.unique(window), best.shape[1]
    of = np.concatenate([np.repeat(met, k), window])
    score, vec_id = np.concatenate([best[met].ravel(), score]), np.concatenate([ids[met].ravel(), vec_id])
    order = np.lexsort((vec_id, -score, of))
    of = of[order]
    kept = order[np.arange(len(of)) - np.searchsorted(of, of) < k]
    best[met], ids[met] = score[kept].reshape(-1, k), vec_id[kept].reshape(-1, k)


def best_of_blocks(windows: Windows, k: int, batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best scores in each window, and their ids, among these blocks; -inf where there are fewer."""
    best = np.full((len(windows.anchor), k), -np.inf)
    ids = np.full(best.shape, np.iinfo(np.int64).max)
    rising, falling = np.maximum(windows.vectors, 0), np.minimum(windows.vectors, 0)
    own = windows.labels[windows.anchor]
    for batch in batches:
        low, high = _matrix(batch.column(3)), _matrix(batch.column(4))
        most = (rising @ high[:, 1:].T + falling @ low[:, 1:].T).T
        least = (rising @ low[:, 1:].T + falling @ high[:, 1:].T).T
        for b in range(len(batch)):
            # the worst score that a window would still take rises as better rows are found
            floor = np.maximum(windows.low, best[:, -1])
            fits = (own >= low[b, 0]) & (own <= high[b, 0]) if windows.same_label else (own != low[b, 0]) | (own != high[b, 0])
            reads = np.flatnonzero(fits & (most[b][windows.anchor] >= floor) & (least[b][windows.anchor] <= windows.high))
            if not len(reads):
                continue
            labels, vec_id = batch.column(0)[b].values.to_numpy(), batch.column(1)[b].values.to_numpy()
            entries = batch.column(2)[b].values.to_numpy().reshape(len(vec_id), -1).astype(float).T
            for a in range(0, len(reads), WINDOWS_AT_ONCE):
                window = reads[a:a + WINDOWS_AT_ONCE]
                anchor = windows.anchor[window]
                score = windows.vectors[anchor] @ entries
                found = (score >= floor[window, None]) & (score <= windows.high[window, None])
                found &= (labels == own[window, None]) == windows.same_label
                found &= vec_id != windows.ids[anchor, None]
                i, j = np.nonzero(found)
                if len(i):
                    _merge(best, ids, window[i], score[i, j], vec_id[j])
    return best, ids


def best_in_windows(stored: DataFrame, windows: Windows, k: int) -> DataFrame:
    """(window, rank, vec_id, score): the ``k`` best rows of all blocks in each window."""
    shared = stored.sparkSession.sparkContext.broadcast(windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, ids = best_of_blocks(shared.value, k, batches)
        window, place = np.nonzero(best > -np.inf)
        yield pa.record_batch([pa.array(window), pa.array(ids[window, place]), pa.array(best[window, place].astype(np.int64))],
                              names=["window", "vec_id", "score"])

    order = Window.partitionBy("window").orderBy(F.desc("score"), "vec_id")
    return (stored.mapInArrow(run, "window long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def hard_negatives(rows: DataFrame, anchor_step: int = ANCHOR_STEP) -> DataFrame:
    """RESULT for the anchors among ``rows`` (vec_id, embedding, label)."""
    spark = rows.sparkSession
    named = rows.where("vec_id IS NOT NULL AND label IS NOT NULL")
    vectors = usable_vectors(named).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS)).alias("vector"))
    folder = fresh_folder(spark, "vector_blocks")
    blocks(in_curve_order(vectors)).write.parquet(folder)
    stored = spark.read.schema(BLOCK).parquet(folder)

    anchors = vectors.where(F.col("vec_id") % anchor_step == 0).distinct()
    size = anchors.agg(F.sum(F.size("vector"))).first()[0] or 0
    passes = -(-size // ANCHOR_VALUES)
    out = fresh_folder(spark, "hard_negatives")
    spark.createDataFrame([], RESULT).write.parquet(out)
    for n in range(passes):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == n).toArrow().combine_chunks()
        if not len(own):
            continue
        ids, labels = own["vec_id"].to_numpy(), own["label"].to_numpy()
        x = _matrix(own["vector"].combine_chunks()).astype(float)
        each = np.arange(len(ids))
        any_score = Windows(ids, labels, x, each, np.full(len(ids), -np.inf), np.full(len(ids), np.inf), True)
        positives = best_in_windows(stored, any_score, POSITIVES).toPandas()
        score = positives["score"].to_numpy()
        near = Windows(ids, labels, x, positives["window"].to_numpy(), -(-LEAST_PERCENT * score // 100), score, False)
        found = best_in_windows(stored, near, NEGATIVES)
        asked = spark.createDataFrame(pa.table({
            "window": np.arange(len(score)), "anchor_id": ids[near.anchor], "positive_id": positives["vec_id"], "positive_score": score}))
        # as many rows as windows, which the anchors of a pass bound
        found.join(F.broadcast(asked), "window").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(out)
    return spark.read.schema(RESULT).parquet(out)
