"""Find documents that contain benchmark passages, reworded ones included.

Passages are compared in a latent semantic space. Document frequencies of all words
are counted on the whole corpus, without the benchmark's own passages, so that a
widely copied one keeps its weight, and give TF-IDF weights; a randomised singular
value decomposition of the benchmark's passages gives the space: each task
multiplies its passages with a random matrix, the products are summed per word, and
one small orthogonalisation remains. Every document is then read as overlapping
windows. A window whose cosine with a benchmark item is high enough is a candidate,
and two checks follow: the longest common subsequence of words must cover most of
the item, and the item's answer must be there: its own answer words, or where the
benchmark has none, its rarest words.

Long items are cut into passages with a vector each, so that a window resembles the
passage it comes from; a candidate is still checked against the whole item. The
benchmark is searched for in parts of ``PART_PASSAGES`` passages, each with a space of
its own that holds every passage fully, so a larger benchmark takes more passes, not
more memory.

Defined results for odd input: a null or empty text is clean; items without words
match nothing; equal items match alike and the smallest id is named; rows are
judged one by one, so repeated rows get equal verdicts; an empty benchmark leaves
everything clean; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqrec.llm import words

#: Hash buckets of words.
BUCKETS = 1 << 18
#: Passages per part, and dimensions of a part's space.
PART_PASSAGES, RANK = 200, 256
#: Words in half a window; windows overlap by half.
STRIPE = 16
#: Words in a passage, at most; shorter items are one passage.
PASSAGE = 4 * STRIPE
#: Least cosine of a candidate, and least share of an item's words in common order.
LEAST_COSINE, LEAST_OVERLAP = 0.3, 0.6
#: Words in more than this share of all documents keep only this much of their weight.
COMMON, FAINT = 0.05, 0.3
#: Slots of the table that tells which three words in a row stand in the benchmark.
TRIPLES = 1 << 24
#: Rarest words that stand for an answer, and the share of them that must be there.
ANSWER_WORDS, LEAST_ANSWER = 5, 0.4


@dataclass
class Part:
    """Some benchmark items in their latent space."""

    ids: list[int]
    sequences: list[np.ndarray]  #: word hashes of each item
    answers: list[np.ndarray]    #: word hashes that must be there
    term: np.ndarray             #: row of the space for each bucket, -1 if none
    space: np.ndarray            #: terms by dimensions
    vectors: np.ndarray          #: passages by dimensions, of length 1
    owner: np.ndarray            #: item of each passage
    peak: np.ndarray             #: greatest share of each term in any passage


def plain_words(column: pa.Array) -> Iterator[tuple[words.Block, np.ndarray, np.ndarray]]:
    """For runs of rows: the block, and the hashes and rows of its lower-case words without marks."""
    for block in words.blocks(column, words.WORDS_AND_MARKS, lower=True):
        plain = words.WORDS_AND_MARKS[block.data[block.starts]] == 1
        yield block, block.hashes()[plain], block.row[plain]


def bucket_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


def triples(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where three words of one row begin, and the slot of each such triple."""
    begin = np.flatnonzero(row[:-2] == row[2:])
    mixed = (hashes[begin] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[begin + 1]) * np.uint64(0xC2B2AE3D27D4EB4F) ^ hashes[begin + 2]
    return begin, (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64)


def benchmark_triples(items: DataFrame) -> np.ndarray:
    """For each slot, whether a triple of the benchmark falls there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, row in plain_words(batch.column(0)):
                yield pa.record_batch([pa.array(np.unique(triples(hashes, row)[1]))], names=["slot"])

    known = np.zeros(TRIPLES, bool)
    known[items.select("text").mapInArrow(run, "slot long").distinct().toArrow()["slot"].to_numpy()] = True
    return known


def word_weights(docs: DataFrame, items: DataFrame) -> np.ndarray:
    """Inverse document frequency of each bucket over all documents, outside the passages of ``items``."""
    shared = docs.sparkSession.sparkContext.broadcast(benchmark_triples(items))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for block, hashes, row in plain_words(batch.column(0)):
                begin, slot = triples(hashes, row)
                begin = begin[shared.value[slot]]
                own = np.ones(len(hashes), bool)
                for n in range(3):
                    own[begin + n] = False
                met = pd.unique((row * BUCKETS + bucket_of(hashes))[own])
                counts[:BUCKETS] += np.bincount(met % BUCKETS, minlength=BUCKETS)
                counts[BUCKETS] += block.rows
        met = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(met), pa.array(counts[met])], names=["bucket", "n"])

    rows = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS + 1)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    n = max(counts[BUCKETS], 1)
    rarity = np.log((n + 1) / (counts[:BUCKETS] + 1)) + 0.1
    return np.where(counts[:BUCKETS] > max(COMMON * n, 20), FAINT * rarity, rarity).astype(np.float32)


def with_passages(items: DataFrame) -> DataFrame:
    """``items`` with the number of ``passages``, and the ``part`` that searches for those from ``first`` to before ``last``."""
    # marks part words here, so that no passage is longer than it should be
    n_words = F.regexp_count("text", F.lit(r"[^\s\p{Punct}]+"))
    counted = items.withColumn("passages", F.greatest(F.ceil(n_words / PASSAGE), F.lit(1)).cast("long"))
    before = Window.orderBy("item_id", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("begin", F.coalesce(F.sum("passages").over(before), F.lit(0)))
    parts = F.sequence(F.floor(F.col("begin") / PART_PASSAGES), F.floor((F.col("begin") + F.col("passages") - 1) / PART_PASSAGES))
    start = F.col("part") * PART_PASSAGES - F.col("begin")
    return placed.withColumn("part", F.explode(parts)).withColumns({
        "first": F.greatest(start, F.lit(0)), "last": F.least(start + PART_PASSAGES, "passages")})


def cut(hashes: np.ndarray, passages: int, first: int, last: int) -> list[np.ndarray]:
    """The passages from ``first`` to before ``last`` out of ``passages`` of equal length."""
    bounds = np.arange(first, last + 1) * len(hashes) // passages
    return [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def latent_space(items: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row of each bucket in the space, and the space: a basis of the passages' TF-IDF rows.

    With A the passages' matrix and R a random one, the columns of AᵀAR span what
    A's leading right singular vectors span.
    """
    shared = items.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(11).standard_normal((BUCKETS, RANK), np.float32)
        for batch in batches:
            ranges = list(zip(*(batch.column(n).to_pylist() for n in (1, 2, 3))))
            for block, hashes, row in plain_words(batch.column(0)):
                pieces = [p for i in range(block.rows) for p in cut(hashes[row == i], *ranges[block.first + i])]
                if not pieces:
                    continue
                hashes, row = np.concatenate(pieces), np.repeat(np.arange(len(pieces)), list(map(len, pieces)))
                bucket = bucket_of(hashes)
                value = shared.value[bucket]
                product = np.zeros((len(pieces), RANK), np.float32)
                np.add.at(product, row, random[bucket] * value[:, None])
                terms, which = np.unique(bucket[value > 0], return_inverse=True)
                back = np.zeros((len(terms), RANK))
                np.add.at(back, which, (product[row] * value[:, None])[value > 0])
                yield pa.record_batch([
                    pa.array(np.repeat(terms, RANK)), pa.array(np.tile(np.arange(RANK), len(terms))), pa.array(back.ravel()),
                ], names=["bucket", "dimension", "value"])

    sums = items.select("text", "passages", "first", "last").mapInArrow(run, "bucket long, dimension long, value double").groupBy(
        "bucket", "dimension").agg(F.sum("value").cast("float").alias("value")).orderBy("bucket", "dimension").select(
        F.col("bucket").cast("int"), "value").toArrow()
    buckets = np.unique(sums["bucket"].to_numpy())
    term = np.full(BUCKETS, -1)
    term[buckets] = np.arange(len(buckets))
    if not len(buckets):
        return term, np.zeros((0, 0), np.float32)
    left, size, _ = np.linalg.svd(sums["value"].to_numpy().reshape(-1, RANK), full_matrices=False)
    return term, left[:, size > 1e-5 * size[0]].astype(np.float32)


def prepare(items: DataFrame, weights: np.ndarray) -> Part | None:
    """A part of the benchmark, at most ``PART_PASSAGES`` passages, in its latent space."""
    term, space = latent_space(items, weights)
    has_answer = "answer" in items.columns
    rows = items.select("item_id", "text", "passages", "first", "last", *["answer"] * has_answer).orderBy("item_id", "text").toArrow()
    if not len(rows) or not space.size:
        return None

    def per_row(column: pa.ChunkedArray) -> list[np.ndarray]:
        return [h[row == i] for block, h, row in plain_words(column) for i in range(block.rows)]

    sequences = per_row(rows["text"])
    answers = per_row(rows["answer"]) if has_answer else [np.empty(0, np.uint64)] * len(sequences)
    ranges = zip(*(rows[c].to_pylist() for c in ("passages", "first", "last")))
    vectors, owner = [], []
    for i, (hashes, span) in enumerate(zip(sequences, ranges)):
        for passage in cut(hashes, *span):
            bucket = bucket_of(passage)
            bucket = bucket[term[bucket] >= 0]
            vectors.append((space[term[bucket]] * weights[bucket, None]).sum(axis=0))
            owner.append(i)
        if not len(answers[i]):
            distinct = np.unique(hashes)
            answers[i] = distinct[np.argsort(-weights[bucket_of(distinct)], kind="stable")][:ANSWER_WORDS]
    vectors = np.array(vectors, np.float32)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    peak = np.maximum((space @ vectors.T).max(axis=1), 0)
    return Part(rows["item_id"].to_pylist(), sequences, answers, term, space, vectors, np.array(owner), peak)


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, a machine word of columns at a time."""
    places: dict[int, int] = {}
    for i, h in enumerate(item.tolist()):
        places[h] = places.get(h, 0) | 1 << i
    every = (1 << len(item)) - 1
    row = every
    for h in text.tolist():
        match = row & places.get(h, 0)
        row = (row + match | row - match) & every
    return len(item) - row.bit_count()


def candidates(hashes: np.ndarray, row: np.ndarray, rows: int, part: Part, weights: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(row, item, first word) of windows near an item in the latent space.

    A window is no nearer to any passage than the greatest shares of its words add up to.
    Only windows where that is enough are placed in the space.
    """
    begins = np.searchsorted(row, np.arange(rows + 1))
    place = np.arange(len(row)) - begins[row]
    stripes = np.diff(begins) // STRIPE + 2  # the last one stays empty and parts the rows
    base = np.concatenate([[0], np.cumsum(stripes)])
    stripe = base[row] + place // STRIPE
    bucket = bucket_of(hashes)
    weight = weights[bucket]
    squares = np.bincount(stripe, weight * weight, base[-1])
    use = np.flatnonzero((part.term[bucket] >= 0) & (weight > 0))
    if not len(use):
        return
    met, first = np.unique(stripe[use], return_index=True)
    follows = np.append(met[1:] == met[:-1] + 1, False)
    norm = np.sqrt(squares[met] + np.where(follows, squares[np.minimum(met + 1, len(squares) - 1)], 0))
    most = np.add.reduceat(part.peak[part.term[bucket[use]]] * weight[use], first)
    most = most + np.where(follows, np.roll(most, -1), 0)
    hopeful = most >= 0.999 * LEAST_COSINE * norm  # room for rounding
    needed = hopeful | np.roll(hopeful & follows, 1)
    words_in = np.diff(np.append(first, len(use)))
    use = use[np.repeat(needed, words_in)]
    if not len(use):
        return
    first = np.cumsum(words_in[needed]) - words_in[needed]
    sums = np.add.reduceat(part.space[part.term[bucket[use]]] * weight[use, None], first, axis=0) @ part.vectors.T
    at = np.cumsum(needed) - 1
    windows = np.flatnonzero(hopeful)
    near = sums[at[windows]]
    near[follows[windows]] += sums[at[windows[follows[windows]] + 1]]
    for n, passage in zip(*np.nonzero(near >= LEAST_COSINE * norm[windows, None])):
        k = windows[n]
        r = int(np.searchsorted(base, met[k], "right")) - 1
        yield r, int(part.owner[passage]), int(begins[r] + (met[k] - base[r]) * STRIPE)


def row_key() -> Column:
    """What a row's verdict is found by: ids may be missing or shared, and rows equal in both are judged alike."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def search(docs: DataFrame, part: Part, weights: np.ndarray) -> DataFrame:
    """Per row of ``docs``: its key and doc_id, the item it contains or null, and the share of the item's words."""
    shared = docs.sparkSession.sparkContext.broadcast((part, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, weights = shared.value
        for batch in batches:
            best: dict[int, tuple[float, int]] = {}
            for block, hashes, row in plain_words(batch.column(1)):
                ends = np.searchsorted(row, np.arange(block.rows + 1))
                tried: dict[tuple[int, int], tuple[int, int]] = {}
                for r, item, first in candidates(hashes, row, block.rows, part, weights):
                    sequence = part.sequences[item]
                    reach = len(sequence)
                    # each word further on adds one common word at most
                    common, at = tried.get((r, item), (reach, -reach))
                    found = common >= LEAST_OVERLAP * reach
                    if first - at < reach / 8 if found else common + first - at < LEAST_OVERLAP * reach:
                        continue
                    text = hashes[max(ends[r], first - reach):min(ends[r + 1], first + 2 * STRIPE + reach)]
                    if np.isin(part.answers[item], text).mean() < LEAST_ANSWER:
                        continue
                    common = common_subsequence(sequence, text)
                    tried[r, item] = common, first
                    overlap = common / reach
                    if overlap >= LEAST_OVERLAP:
                        best[block.first + r] = max(best.get(block.first + r, (0.0, 0)), (overlap, -item))
            items = [part.ids[-best[i][1]] if i in best else None for i in range(len(batch))]
            overlaps = [best[i][0] if i in best else 0.0 for i in range(len(batch))]
            yield pa.record_batch(
                [batch.column(0), batch.column(2), pa.array(items, pa.int64()), pa.array(overlaps, pa.float64())],
                names=["row", "doc_id", "item_id", "overlap"])

    return docs.select(row_key().alias("row"), "text", F.col("doc_id").cast("long")).mapInArrow(
        run, "row long, doc_id long, item_id long, overlap double")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(row, doc_id, item_id, overlap) of documents that contain a benchmark item: their ``row_key`` and the item they cover most."""
    items = benchmark.where(F.col("text").isNotNull())
    weights = word_weights(docs, items)
    placed = with_passages(items)
    found = None
    for n in range((placed.agg(F.max("part")).first()[0] or 0) + 1):
        part = prepare(placed.where(F.col("part") == n), weights)
        if part:
            leaks = search(docs, part, weights).where("item_id IS NOT NULL")
            found = leaks if found is None else found.union(leaks)
    if found is None:
        return docs.select(row_key().alias("row"), F.col("doc_id").cast("long"), F.lit(None).cast("long").alias("item_id"), F.lit(0.0).alias("overlap")).where("false")
    return found.groupBy("row", "doc_id").agg(F.max_by("item_id", F.struct("overlap", -F.col("item_id"))).alias("item_id"), F.max("overlap").alias("overlap"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: whether it contains a benchmark item, which one, and how much of it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row")).join(leaks.drop("doc_id"), "row", "left").select(
        "doc_id", F.col("item_id").isNotNull().alias("contaminated"), "item_id", F.coalesce("overlap", F.lit(0.0)).alias("overlap"))
