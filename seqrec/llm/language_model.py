"""Score texts by the likelihood that a hidden Markov model gives them.

Every word is written by one of a few hidden states, and the state changes from word
to word. The model learns on its own which words go together, such as those of one
language or one kind of text.

Word counts cover the whole training text, so their table grows with it. What every
task needs does not: the states know at most FREQUENT words by name and all others
by their ending, and a word is then drawn among those of its ending by its count:

    P(word | state) = P(ending | state) * P(word | ending)

Words that are not among the frequent ones are looked up with a join on the word. None
of them is common, so no task gets many rows for one word.

Training is Baum-Welch: each round, all tasks read their documents, in pieces of PIECE
tokens, and add up how often each state starts, follows another and writes each
symbol; the sums give the next model. The first model comes from a few pieces only.
Scoring is the forward recursion over whole texts, scaled at every token, and exact.

Defined results for odd input: a null or empty text, or one without words, is its end
token; a document without an id is trained on; repeated rows are scored alike and each
counts in training; with nothing to train on, every word has the same probability; an
empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.llm import words
from seqrec.llm.labelled import fold
from seqrec.session import fresh_folder

#: Hidden states.
STATES = 8
#: Passes over the training text.
ROUNDS = 4
#: Most words that the states know by name.
FREQUENT = 1 << 16
#: Classes of word endings.
ENDINGS = 1 << 10
#: Tokens in a piece of training text.
PIECE = 512
#: Pieces that the first model is made from, and passes over them.
FIRST_PIECES, FIRST_ROUNDS = 1_000, 12
#: Tokens that a task trains on at a time (about 100 MB of working memory).
TOKENS_AT_ONCE = 400_000
#: Share of each state's probability that follows the overall counts, so that every state can write every word.
BACKGROUND = 0.02


@dataclass
class Vocabulary:
    """What every task knows about the training text; at most FREQUENT + ENDINGS entries long."""

    frequent: np.ndarray     #: hashes of the frequent words, ascending
    counts: np.ndarray       #: how often each of them occurs
    rare_tokens: np.ndarray  #: per ending, how many tokens are other words with it
    rare_words: np.ndarray   #: per ending, how many different words those are
    documents: int           #: training documents, each with one end token

    @property
    def tokens(self) -> int:
        return int(self.counts.sum() + self.rare_tokens.sum()) + self.documents

    @property
    def words(self) -> int:
        return int(len(self.frequent) + self.rare_words.sum()) + (self.documents > 0)

    @property
    def symbols(self) -> np.ndarray:
        """How often each symbol occurs: the frequent words, the endings, the end token."""
        return np.concatenate([self.counts, self.rare_tokens, [self.documents]])


@dataclass
class Model:
    """Probabilities of the first state, of state after state, and of each symbol (row) by state."""

    start: np.ndarray
    moves: np.ndarray
    writes: np.ndarray


def endings(block: words.Block) -> np.ndarray:
    """The class of each word's last two bytes."""
    last = block.data[block.ends - 1].astype(np.int32)
    other = np.where(block.ends - block.starts > 1, block.data[block.ends - 2], 0).astype(np.int32)
    return (last * 251 + other * 31) % ENDINGS


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, ending, n) of every different word in ``text``, a word given by its 64-bit hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column(0), lower=True):
                found, first, n = np.unique(block.hashes(), return_index=True, return_counts=True)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(endings(block)[first]), pa.array(n)],
                                      names=["word", "ending", "n"])

    return docs.select("text").mapInArrow(run, "word long, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, documents: int) -> Vocabulary:
    """The frequent words of ``counts``: all above some count, FREQUENT at most."""
    step = F.floor(F.log2("n") * 16)  # a few hundred steps, however large the counts
    steps = sorted((r.asDict() for r in counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).collect()),
                   key=lambda r: -r["step"])
    least, taken = float("inf"), 0
    for r in steps:
        taken += r["words"]
        if taken > FREQUENT:
            break
        least = r["step"]
    top = counts.where(step >= least).select("word", "n").toArrow() if steps else None
    hashes = top["word"].to_numpy().view(np.uint64) if top else np.empty(0, np.uint64)
    order = np.argsort(hashes)
    rare_tokens, rare_words = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    for r in counts.where(step < least).groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        rare_tokens[r["ending"]], rare_words[r["ending"]] = r["n"], r["words"]
    return Vocabulary(hashes[order], top["n"].to_numpy()[order] if top else np.empty(0, np.int64),
                      rare_tokens, rare_words, documents)


def encode(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """Per row of ``docs`` (row, doc_id, held_out, text), its symbols and its words that are not frequent.

    ``common`` sums log10(count + 1) over the tokens that need no join, ``within`` the
    probability of the others among those of their ending, but for their own count.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        n_frequent, end = len(known.frequent), len(known.frequent) + ENDINGS
        table = np.append(known.frequent, np.uint64(0))
        weight = np.concatenate([np.log10(known.counts + 1.0), np.zeros(ENDINGS)])
        spread = np.concatenate([np.zeros(n_frequent), -np.log10(known.rare_tokens + known.rare_words + 1.0)])
        for batch in batches:
            for block in words.blocks(batch.column(3), lower=True):
                hashes, row, n = block.hashes(), block.row, np.diff(block.bounds)
                place = np.searchsorted(known.frequent, hashes)
                rare = table[place] != hashes if n_frequent else np.ones(len(hashes), bool)
                symbol = np.where(rare, n_frequent + endings(block), place).astype(np.int32)
                bounds = block.bounds + np.arange(block.rows + 1)
                symbols = np.full(bounds[-1], end, np.int32)
                symbols[np.arange(len(symbol)) + row] = symbol

                order = np.lexsort((hashes[rare], row[rare]))
                word, of = hashes[rare][order], row[rare][order]
                first = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (of[1:] != of[:-1]))[:len(word)])
                times = np.diff(np.append(first, len(word)))
                others = pa.StructArray.from_arrays([pa.array(word[first].view(np.int64)), pa.array(times)], ["word", "n"])
                yield pa.record_batch([
                    *(batch.column(i).slice(block.first, block.rows) for i in range(3)), pa.array(n + 1),
                    pa.array(n - np.bincount(row[rare], minlength=block.rows) + (known.documents > 0)),
                    pa.array(np.bincount(row, weight[symbol], block.rows) + np.log10(known.documents + 1)),
                    pa.array(np.bincount(row, spread[symbol], block.rows)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(symbols)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(of[first], np.arange(block.rows + 1)).astype(np.int32)), others),
                ], names=["row", "doc_id", "held_out", "n_tokens", "n_known", "common", "within", "symbols", "others"])

    return docs.select("row", "doc_id", "held_out", "text").mapInArrow(
        run, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, common double, within double, "
             "symbols array<int>, others array<struct<word: long, n: long>>")


def _by_step(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences, longest first: their order, the places of all first tokens, then of all second ones, ..., and how many of each."""
    order = np.argsort(-sizes, kind="stable")
    running = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
    step = np.repeat(np.arange(len(running)), running)
    first = np.concatenate([[0], np.cumsum(running)])
    return order, starts[order][np.arange(first[-1]) - first[step]] + step, first


def expected_counts(model: Model, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each state is expected to start, to follow another and to write each symbol, in these sequences."""
    _, place, first = _by_step(starts, sizes)
    written = symbols[place]
    chance = model.writes[written]
    before, after, total = np.empty_like(chance), np.ones_like(chance), np.empty(len(chance), chance.dtype)
    for t in range(len(first) - 1):
        a, b = first[t], first[t + 1]
        now = chance[a:b] * (before[first[t - 1]:first[t - 1] + b - a] @ model.moves if t else model.start)
        total[a:b] = now.sum(1)
        before[a:b] = now / total[a:b, None]
    moves = np.zeros_like(model.moves)
    for t in range(len(first) - 2, 0, -1):
        a, b = first[t], first[t + 1]
        last = slice(first[t - 1], first[t - 1] + b - a)
        ahead = chance[a:b] * after[a:b] / total[a:b, None]
        moves += before[last].T @ ahead
        after[last] = ahead @ model.moves.T
    state = before * after
    writes = np.stack([np.bincount(written, state[:, k], len(model.writes)) for k in range(state.shape[1])], axis=1)
    return state[:first[1]].sum(0) if len(first) > 1 else np.zeros_like(model.start), moves * model.moves, writes


def next_model(known: Vocabulary, start: np.ndarray, moves: np.ndarray, writes: np.ndarray) -> Model:
    """The model that explains the expected counts best, with a share of the overall counts in every state."""
    overall = (known.symbols + 1.0) / (known.symbols + 1.0).sum()
    writes = writes / np.maximum(writes.sum(0), 1e-9)
    writes = (1 - BACKGROUND) * writes + BACKGROUND * overall[:, None]
    return Model((start + 1) / (start + 1).sum(), (moves + 1) / (moves + 1).sum(1, keepdims=True), writes / writes.sum(0))


def first_model(known: Vocabulary, encoded: DataFrame) -> Model:
    """A model from FIRST_PIECES pieces of training text, to start from; the pieces whose hashes are lowest."""
    piece = F.explode(F.sequence(F.lit(0), F.floor((F.size("symbols") - 1) / PIECE).cast("int"))).alias("piece")
    chosen = (encoded.select("symbols", "row", piece).select(F.slice("symbols", F.col("piece") * PIECE + 1, PIECE).alias("symbols"),
                                                           F.xxhash64("row", "piece").alias("order"))
              .orderBy("order").limit(FIRST_PIECES).select("symbols").toArrow()["symbols"].combine_chunks())
    symbols, bounds = chosen.flatten().to_numpy(), np.concatenate([[0], np.cumsum(chosen.value_lengths().to_numpy())]).astype(np.int64)
    rng = np.random.default_rng(11)
    overall = known.symbols + 1.0
    model = next_model(known, np.zeros(STATES), 50 * STATES * np.eye(STATES), overall[:, None] * rng.gamma(1.0, size=(len(overall), STATES)))
    for _ in range(FIRST_ROUNDS if len(symbols) else 0):
        model = next_model(known, *expected_counts(model, symbols, bounds[:-1], np.diff(bounds)))
    return model


def trained(known: Vocabulary, encoded: DataFrame, model: Model) -> Model:
    """One round of Baum-Welch over all rows of ``encoded``; every task sends one row per symbol it has met."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    states = [f"s{k}" for k in range(STATES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*(x.astype(np.float32) for x in (shared.value.start, shared.value.moves, shared.value.writes)))
        sums = [np.zeros(x.shape) for x in (model.start[None], model.moves, model.writes)]
        for batch in batches:
            symbols, sizes = batch.column(0).flatten().to_numpy(), batch.column(0).value_lengths().to_numpy().astype(np.int64)
            pieces = -(-sizes // PIECE)
            ends, at = np.cumsum(sizes), np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts = np.repeat(ends - sizes, pieces) + at * PIECE
            length = np.minimum(np.repeat(ends, pieces) - starts, PIECE)
            cuts = np.searchsorted(starts, np.arange(0, len(symbols), TOKENS_AT_ONCE))
            for a, b in zip(cuts, np.append(cuts[1:], len(starts))):
                for total, part in zip(sums, expected_counts(model, symbols, starts[a:b], length[a:b])):
                    total += part
        table = np.concatenate(sums)
        met = np.flatnonzero(table.any(1))
        yield pa.record_batch([pa.array(met), *(pa.array(table[met, k]) for k in range(STATES))], names=["at", *states])

    rows = (encoded.select("symbols").mapInArrow(run, "at long, " + ", ".join(f"{s} double" for s in states))
            .groupBy("at").agg(*(F.sum(s).alias(s) for s in states)).toArrow())
    table = np.zeros((1 + STATES + len(model.writes), STATES))
    table[rows["at"].to_numpy()] = np.stack([rows[s].to_numpy() for s in states], axis=1)
    shared.unpersist()
    return next_model(known, table[0], table[1:1 + STATES], table[1 + STATES:])


def log_likelihoods(model: Model, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """log10 of the probability of each sequence of ``symbols``; the sequences follow one another."""
    starts = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), "left")
    found, state = np.zeros(len(sizes)), model.start[None]
    for t, n in enumerate(running):
        now = (state[:n] @ model.moves if t else state) * model.writes[symbols[starts[:n] + t]]
        total = now.sum(1)
        found[:n] += np.log10(total)
        state = now / total[:, None]
    out = np.empty(len(sizes))
    out[order] = found
    return out


def score(encoded: DataFrame, known: Vocabulary, counts: DataFrame, model: Model) -> DataFrame:
    """Per row of ``encoded``: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    plain = ["row", "doc_id", "held_out", "n_tokens", "n_known", "common", "within"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(len(plain))
            sizes = column.value_lengths().to_numpy().astype(np.int64)
            states = pa.array(log_likelihoods(shared.value, column.flatten().to_numpy(), sizes))
            yield pa.record_batch([*batch.columns[:len(plain)], states], names=[*plain, "states"])

    scored = encoded.select(*plain, "symbols").mapInArrow(
        run, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, common double, within double, states double")
    others = (encoded.select("row", F.inline("others")).join(counts.select("word", F.col("n").alias("count")), "word")
              .groupBy("row").agg(F.sum("n").alias("met"), F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("rare")))
    rare = F.coalesce("rare", F.lit(0.0))
    return scored.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("met", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("common") + rare - F.col("n_tokens") * float(np.log10(known.tokens + known.words + 1))).alias("base_score"),
        (F.col("states") + F.col("within") + rare).alias("score"))


def text_likelihoods(docs: DataFrame, held_out) -> DataFrame:
    """Scores of all ``docs`` (doc_id, text) by a model of those that ``held_out`` does not select."""
    spark = docs.sparkSession

    def store(df: DataFrame, name: str) -> DataFrame:
        folder = fresh_folder(spark, name)
        df.write.parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    counts = store(word_counts(rows.where("NOT held_out")), "words")
    known = vocabulary(counts, rows.where("NOT held_out").count())
    encoded = store(encode(rows, known), "symbols")
    training = encoded.where("NOT held_out")
    model = first_model(known, training)
    for _ in range(ROUNDS):
        model = trained(known, training, model)
    return score(encoded, known, counts, model)


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, scored by a model of six sevenths of them."""
    return text_likelihoods(spark.read.parquet(f"{sf_dir}/documents.parquet"), fold(F.col("doc_id"), 7) == 2)
