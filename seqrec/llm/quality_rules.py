"""Keep documents that read like trusted text rather than like the raw corpus.

Two multinomials over hashed word n-grams are counted on the whole corpus: one
over all documents, one over the trusted ones, which meet strict limits on marks
and repetition. A document's score is the mean log-likelihood ratio of its
n-grams, trusted against raw, so length does not matter. One threshold decides
for every document; plain counts reject the shortest and the most repetitive.

Defined results for odd input: a null or empty text has no words and is not
kept; rows are judged one by one, so repeated rows get equal verdicts; if no
document is trusted, only the plain counts decide; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.llm import words

#: Hash buckets of the n-gram counts.
BUCKETS = 1 << 16
#: Added to every bucket's count.
SMOOTHING = 0.5
#: Lowest mean log-likelihood ratio of a document that is kept.
LEAST_SCORE = -0.3
#: A document needs so many words, and at most this share of them in repeated windows.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: A trusted document has at most this share of repeated words, and of marks to words.
TRUSTED_REPEATED, TRUSTED_SYMBOLS = 0.05, 0.01

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_CODE_POINT = np.ones(256, bool)  # bytes that begin a character
_CODE_POINT[0x80:0xC0] = False

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeats(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values in rows: how often each occurs in its row, and whether it occurred before."""
    code, _ = pd.factorize(words.mix(hashes + words.mix(row.astype(np.uint64) + np.uint64(1))))
    first = np.full(code.max(initial=-1) + 1, len(code))
    np.minimum.at(first, code, np.arange(len(code)))
    return np.bincount(code)[code] if len(code) else code, np.arange(len(code)) > first[code]


def plain_counts(block: words.Block) -> np.ndarray:
    """The COUNTS of each row, as columns."""
    def per_row(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[block.offsets[1:]] - sums[block.offsets[:-1]]

    line_ends = np.flatnonzero(block.data == 0x0A)
    cuts = np.unique(np.concatenate([block.offsets, line_ends + 1]))
    starts = cuts[:-1]
    ends = cuts[1:] - (block.data[cuts[1:] - 1] == 0x0A) if len(starts) else starts
    worded = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends = starts[worded], ends[worded]
    line_row = np.searchsorted(block.offsets, starts, "right") - 1
    _, again = _repeats(words.span_hashes(block.data, starts, ends), line_row)

    first, _ = words.windows(block.bounds, 3)
    times, _ = _repeats(words.window_hashes(block.hashes(), first, 3), block.row[first])
    cover = np.zeros(len(block.starts) + 3, np.int64)
    common = first[times > 1]
    for i in range(3):
        cover[common + i] = 1
    repeated = np.bincount(block.row, cover[:len(block.starts)], block.rows).astype(np.int64)
    return np.stack([
        np.diff(block.bounds),
        per_row(_CODE_POINT[block.data] & (words.WORDS[block.data] > 0)),
        per_row(_SYMBOL[block.data]),
        np.bincount(line_row[again], minlength=block.rows),
        repeated,
    ])


def ngram_buckets(column: pa.Array) -> Iterator[tuple[words.Block, np.ndarray, np.ndarray]]:
    """For runs of rows: the block, and the row and bucket of each word, mark and pair of neighbours."""
    for block in words.blocks(column, words.WORDS_AND_MARKS):
        single = block.hashes()
        starts, _ = words.windows(block.bounds, 2)
        keys = np.concatenate([single, words.window_hashes(single, starts, 2)]) % np.uint64(BUCKETS)
        yield block, np.concatenate([block.row, block.row[starts]]), keys.astype(np.int64)


def trusted(counts: np.ndarray) -> np.ndarray:
    """Whether rows with these plain counts belong to the trusted text."""
    n_words, _, n_symbols, n_dup_lines, n_repeat_words = counts
    return ((n_words >= LEAST_WORDS) & (n_dup_lines == 0) & (n_repeat_words <= TRUSTED_REPEATED * n_words)
            & (n_symbols <= TRUSTED_SYMBOLS * n_words))


def likelihood_ratios(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each bucket, trusted against raw, counted over all documents.

    Every task sends one row per bucket it has met, however much text it reads.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            column = batch.column(0)
            keep = np.concatenate([trusted(plain_counts(b)) for b in words.blocks(column)] or [np.empty(0, bool)])
            for block, row, bucket in ngram_buckets(column):
                raw += np.bincount(bucket, minlength=BUCKETS)
                good += np.bincount(bucket[keep[block.first + row]], minlength=BUCKETS)
        met = np.flatnonzero(raw)
        yield pa.record_batch([pa.array(met), pa.array(raw[met]), pa.array(good[met])], names=["bucket", "raw", "good"])

    counts = (docs.select("text").mapInArrow(run, "bucket long, raw long, good long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toArrow())
    raw, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts["bucket"].to_numpy()] = counts["raw"].to_numpy()
    good[counts["bucket"].to_numpy()] = counts["good"].to_numpy()
    if not good.any():
        return np.zeros(BUCKETS)
    raw, good = raw + SMOOTHING, good + SMOOTHING
    return np.log(good / good.sum()) - np.log(raw / raw.sum())


def judge(docs: DataFrame, ratios: np.ndarray, least_score: float = LEAST_SCORE) -> DataFrame:
    """Per row of ``docs``: doc_id, the plain counts, base_failed, kept and the score."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            counts = np.concatenate([plain_counts(b) for b in words.blocks(column)] or [np.empty((5, 0), np.int64)], axis=1)
            scores = np.zeros(len(column))
            for block, row, bucket in ngram_buckets(column):
                total = np.bincount(row, shared.value[bucket], block.rows)
                scores[block.first:block.first + block.rows] = total / np.maximum(np.bincount(row, minlength=block.rows), 1)
            failed = (counts[0] < LEAST_WORDS) | (counts[4] > MOST_REPEATED * counts[0])
            yield pa.record_batch(
                [batch.column(0), *map(pa.array, counts), pa.array(failed), pa.array(~failed & (scores >= least_score)),
                 pa.array(scores)], names=["doc_id", *COUNTS, "base_failed", "kept", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, {', '.join(c + ' long' for c in COUNTS)}, base_failed boolean, kept boolean, score double")


def trusted_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plain counts and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return judge(docs, likelihood_ratios(docs))
