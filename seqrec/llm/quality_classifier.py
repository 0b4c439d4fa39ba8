"""Score documents for quality with logistic regression over hashed word n-grams.

Features are a text's words, marks and pairs of neighbours, hashed into a fixed
number of buckets; a word that follows itself gives one feature of its own,
whichever word it is. The model is trained by follow-the-regularised-leader
updates, which leave most weights at exactly zero, on a bounded sample of
labelled documents. Every document is then scored by one sparse dot product.

Defined results for odd input: a null or empty text has no features and gets
the model's base rate; without labels every score is 0.5; rows are scored one by
one, so repeated rows get equal scores; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.llm import words
from seqrec.llm.labelled import TRAINING_ROWS, fold, training_sample

#: Hash buckets; the last one is the constant feature.
BUCKETS = 1 << 18
#: Passes over the training sample.
PASSES = 4
#: Step size, its damping, and the two penalties of the updates.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1

_SAME = np.uint64(0x5851F42D4C957F2D)


def features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of rows: the first row, each row's bounds, and its buckets with their values.

    A row's values are the roots of its counts, scaled to length 1; the constant
    feature is added on top.
    """
    for block in words.blocks(column, words.WORDS_AND_MARKS):
        single = block.hashes()
        starts, _ = words.windows(block.bounds, 2)
        pairs = words.window_hashes(single, starts, 2)
        pairs[single[starts] == single[starts + 1]] = _SAME
        row = block.row
        keys = np.concatenate([single, pairs]) % np.uint64(BUCKETS - 1)
        keys = keys.astype(np.int64) + np.concatenate([row, row[starts]]) * BUCKETS
        keys = np.concatenate([keys, np.arange(block.rows) * BUCKETS + BUCKETS - 1])
        keys, counts = np.unique(keys, return_counts=True)
        row, bucket = keys // BUCKETS, keys % BUCKETS
        value = np.sqrt(counts)
        constant = bucket == BUCKETS - 1
        norm = np.sqrt(np.bincount(row, np.where(constant, 0, counts), block.rows))
        value = np.where(constant, 1.0, value / np.maximum(norm, 1.0)[row])
        yield block.first, np.searchsorted(row, np.arange(block.rows + 1)), bucket, value


def train(texts: pa.Array, labels: np.ndarray, passes: int = PASSES) -> np.ndarray:
    """Weights per bucket after follow-the-regularised-leader updates in row order."""
    rows = []
    for first, bounds, bucket, value in features(texts):
        rows += [(bucket[a:b].astype(np.int32), value[a:b].astype(np.float32), labels[first + i])
                 for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))]
    pull, squares = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weight(at: np.ndarray | slice) -> np.ndarray:
        z, n = pull[at], squares[at]
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for _ in range(passes):
        for bucket, value, label in rows:
            w = weight(bucket)
            gradient = (_probability(w @ value) - label) * value
            n = squares[bucket]
            grown = n + gradient * gradient
            pull[bucket] += gradient - (np.sqrt(grown) - np.sqrt(n)) / ALPHA * w
            squares[bucket] = grown
    return weight(slice(None))


def _probability(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def fit(sample: DataFrame) -> np.ndarray:
    """Train on a bounded one-partition sample of (text, label) inside a task; return the weights."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            table = pa.Table.from_batches(batches)
            weights = train(table["text"], table["label"].to_numpy())
            used = np.flatnonzero(weights)
            yield pa.record_batch([pa.array(used), pa.array(weights[used])], names=["bucket", "weight"])

    model = sample.mapInArrow(run, "bucket long, weight double").toArrow()
    weights = np.zeros(BUCKETS)
    weights[model["bucket"].to_numpy()] = model["weight"].to_numpy()
    return weights


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and score of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bounds, bucket, value in features(batch.column(1)):
                sums = np.add.reduceat(shared.value[bucket] * value, bounds[:-1])
                yield pa.record_batch(
                    [batch.column(0).slice(first, len(sums)), pa.array(_probability(sums))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def quality_scores(spark: SparkSession, sf_dir: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """Quality of every document; one fold of three is kept out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    weights = fit(training_sample(docs, labels, "quality", fold(F.col("doc_id"), 3) != 1, rows))
    return score(docs, weights).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
