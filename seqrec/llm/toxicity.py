"""Score documents for toxicity: a learned lexicon, its misspellings, and their context.

The lexicon holds word beginnings that mark toxic documents in a labelled sample.
Its trie is intersected with a Levenshtein automaton of distance one, which gives
one table of states; words of all documents walk through that table side by side,
and nearly all leave it after a few letters. A word is a hit if it begins with a
lexicon entry, or if it is as a whole one edit away from a longer entry and is not
itself a word of harmless documents.

A hit counts less where its context window shows that it is quoted: between an
opening and a closing quotation mark on the same line.

Defined results for odd input: a null or empty text has no hits and gets the
share of toxic documents among those without hits; without labels every score
is 0; rows are scored one by one, so repeated rows get equal scores; extra
columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.llm.labelled import fold, training_sample
from seqrec.llm.memory import releasing

#: Letters of a lexicon entry, least and most, and from how many on misspellings count.
SHORTEST, LONGEST, FUZZY_FROM = 4, 12, 5
#: An entry occurs in so many toxic sample documents, and in few others.
LEAST_DOCUMENTS, LEAST_PRECISION = 3, 0.9
#: Each entry halves the need to explain its documents again; entries stop below this
#: need, or below this share of all toxic documents.
LEAST_NEED, LEAST_SHARE = 1.0, 0.004
#: Most labelled documents that the lexicon is learned from.
SAMPLE_ROWS = 5_000
#: What a misspelling counts of its entry's weight, and a quoted hit of an unquoted one.
MISSPELLED, QUOTED = 0.8, 0.3
#: Characters on each side of a hit that are searched for quotation marks.
WINDOW = 80
#: Characters of text walked through at a time.
BLOCK_CHARACTERS = 1 << 21

_WORD = re.compile(r"[^\W_]+")
_OPENED = re.compile(r"""(?:^|[\s(])["'“„«‘][^\S\n]?(?=\S)[^"“”„«»\n]*$""")
_CLOSED = re.compile(r"""^[^"“”„«»\n]*?\S[^\S\n]?["'”“»’](?=$|[\s).,;:!?])""")


@dataclass
class Lexicon:
    """Entries with the share of toxic documents among those that hold them."""

    entries: dict[str, float]
    harmless: frozenset[str]  #: words one edit from an entry that harmless documents use
    otherwise: float          #: share of toxic documents among those without a hit


def _starts(word: str) -> list[str]:
    return [word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1)]


def learn(texts: list[str], labels: np.ndarray) -> Lexicon:
    """Choose entries that explain the toxic documents, most useful first.

    Documents with the same longest word are taken for copies and share one vote,
    or else any word of an often copied toxic document would seem toxic.
    """
    texts = [t.lower() for t in texts]
    shared: dict[str, str] = {}  # one object for each word, however many documents have it
    found = [{shared.setdefault(w, w) for w in _WORD.findall(t)} for t in texts]
    longest = [max(words, key=lambda w: (len(w), w), default="") for words in found]
    copies = Counter(longest)
    vote = np.array([1 / copies[w] for w in longest])
    toxic = np.flatnonzero(labels)
    clean = np.flatnonzero(np.asarray(labels) == 0)
    holding: dict[str, list[int]] = {}
    for i in toxic:
        for start in {s for w in found[i] for s in _starts(w)}:
            holding.setdefault(start, []).append(i)
    support = {s: vote[rows].sum() for s, rows in holding.items() if len(rows) >= LEAST_DOCUMENTS}
    support = {s: v for s, v in support.items() if v >= LEAST_DOCUMENTS}
    against: Counter[str] = Counter()

    def precise(start: str) -> bool:
        return support[start] >= LEAST_PRECISION * (support[start] + against[start])

    # what a few harmless documents rule out need not be looked for in the others
    step, known = 500, {}
    for n, i in enumerate(clean):
        if n % step == 0:
            support = {s: v for s, v in support.items() if precise(s)}
            known = {}
        for w in found[i] - known.keys():
            known[w] = [s for s in _starts(w) if s in support]
        for start in {s for w in found[i] for s in known[w]}:
            against[start] += vote[i]
    rest = {s for s in support if precise(s)}
    need, entries = vote.copy(), {}
    least = max(LEAST_NEED, LEAST_SHARE * vote[toxic].sum())
    while rest:
        worth = {s: need[holding[s]].sum() - against[s] for s in rest}
        best = max(rest, key=lambda s: (round(worth[s], 6), len(s), s))
        if worth[best] < least:
            break
        entries[best] = float((support[best] + 0.5) / (support[best] + against[best] + 1))
        need[holding[best]] /= 2
        rest = {s for s in rest if worth[s] >= least and not s.startswith(best) and not best.startswith(s)}
    if not entries:
        return Lexicon({}, frozenset(), float(np.mean(labels)))
    machine = Automaton(entries)
    harmless, marked = set(), np.zeros(len(texts), bool)
    for i, text in enumerate(texts):
        begins, hits = machine.walk(text)
        marked[i] = (hits >= 0).any()
        if not labels[i]:
            harmless.update(_WORD.match(text, b).group() for b in begins[hits < 0].tolist())
    return Lexicon(entries, frozenset(harmless), float((np.sum(labels[~marked]) + 0.5) / ((~marked).sum() + 100)))


class Automaton:
    """The lexicon's trie intersected with a distance-one Levenshtein automaton, made deterministic.

    State 0 is dead and state 1 the start. A state holds the trie node reached
    without an edit, and all nodes reached with one edit or none for entries that
    may be misspelled.
    """

    def __init__(self, entries: dict[str, float]):
        self.entries = list(entries)
        letters = sorted(set("".join(self.entries)))
        self.symbol = np.zeros(0x10000, np.uint8)  # 0 ends a word, 1 is a letter outside the lexicon
        self.symbol[[i for i in range(0x10000) if chr(i).isalnum()]] = 1
        for k, letter in enumerate(letters):
            self.symbol[ord(letter)] = k + 2
        exact = {e[:n] for e in self.entries for n in range(len(e) + 1)}
        long = [e for e in self.entries if len(e) >= FUZZY_FROM]
        near = {e[:n] for e in long for n in range(len(e) + 1)}
        after = {p: [p + c for c in letters if p + c in near] for p in near}

        def closed(nodes: set[tuple[str, int]]) -> frozenset[tuple[str, int]]:
            """With the nodes that leaving out a letter reaches; one edit is useless where none is needed."""
            skipped = {(child, 1) for p, edits in nodes if not edits for child in after[p]}
            every = nodes | skipped
            return frozenset((p, e) for p, e in every if not e or (p, 0) not in every)

        start = ("", closed({("", 0)} if long else set()))
        number, todo, rows = {start: 1}, [start], [np.zeros(len(letters) + 2, np.int32)]
        self.entry, self.near = [-1, -1], [False, False]
        while todo:
            path, nodes = todo.pop(0)
            row = np.zeros(len(letters) + 2, np.int32)
            for k, letter in enumerate(["", *letters], 1):
                if path in self.entries and path:
                    break  # the word is a hit, whatever follows
                onward = path + letter if letter and path is not None and path + letter in exact else None
                moved = set()
                for p, edits in nodes:
                    if letter and p + letter in near:
                        moved.add((p + letter, edits))
                    if not edits:
                        moved.add((p, 1))
                        moved.update((child, 1) for child in after[p])
                state = (onward, closed(moved))
                if onward is None and not state[1]:
                    continue
                if state not in number:
                    number[state] = len(number) + 1
                    todo.append(state)
                    self.entry.append(self.entries.index(onward) if onward in self.entries else -1)
                    self.near.append(any(p in long for p, _ in state[1]))
                row[k] = number[state]
            rows.append(row)
        self.table = np.stack(rows)
        self.entry, self.near = np.array(self.entry), np.array(self.near)

    def walk_word(self, word: str) -> tuple[str | None, bool]:
        """The entry that a word begins with, and whether it is only one edit from an entry."""
        state = 1
        for letter in word:
            state = self.table[state, self.symbol[min(ord(letter), 0xFFFF)]]
            if self.entry[state] >= 0:
                return self.entries[self.entry[state]], False
            if not state:
                return None, False
        return None, bool(self.near[state])

    def walk(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where hits begin in a lower-case text, and their entries; -1 for one edit from some entry."""
        points = np.frombuffer((text + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.symbol[np.minimum(points, 0xFFFF)]
        at = np.flatnonzero((symbols != 0) & (np.concatenate([[0], symbols[:-1]]) == 0))
        first, state = at, np.ones(len(at), np.int32)
        begins, entries = [], []
        while len(at):
            symbol = symbols[at]
            ended = symbol == 0
            near = ended & self.near[state]
            begins.append(first[near])
            entries.append(np.full(near.sum(), -1))
            state = self.table[state, symbol]
            hit = self.entry[state] >= 0
            begins.append(first[hit])
            entries.append(self.entry[state[hit]])
            alive = (state > 0) & ~ended & ~hit
            at, first, state = at[alive] + 1, first[alive], state[alive]
        begins = np.concatenate([np.empty(0, np.int64), *begins])
        entries = np.concatenate([np.empty(0, np.int64), *entries])
        order = np.argsort(begins, kind="stable")
        return begins[order], entries[order]


def _blocks(column: pa.Array) -> Iterator[list[str]]:
    texts, size = [], 0
    for text in column.to_pylist():
        text = (text or "").lower()
        texts.append(text)
        size += len(text)
        if size >= BLOCK_CHARACTERS:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def quoted(text: str, begin: int, end: int) -> bool:
    """Whether ``text[begin:end]`` stands between quotation marks within its window."""
    return bool(_OPENED.search(text[max(0, begin - WINDOW):begin]) and _CLOSED.search(text[end - 1:end + WINDOW]))


def document_scores(column: pa.Array, lexicon: Lexicon, machine: Automaton) -> np.ndarray:
    """One score per row: the chance that at least one of its distinct hits is meant."""
    out = []
    for texts in _blocks(column):
        whole = "\n".join(texts)
        begins, entries = machine.walk(whole)
        offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        rows = np.searchsorted(offsets, begins, "right") - 1
        weights: dict[tuple[int, str], float] = {}
        for begin, entry, row in zip(begins.tolist(), entries.tolist(), rows.tolist()):
            word = _WORD.match(whole, begin).group()
            if entry < 0:
                if word in lexicon.harmless:
                    continue
                weight, name = MISSPELLED, word
            else:
                name = machine.entries[entry]
                weight = lexicon.entries[name]
            if quoted(whole, begin, begin + len(word)):
                weight *= QUOTED
            weights[row, name] = max(weight, weights.get((row, name), 0.0))
        clean = np.full(len(texts), 1.0 - lexicon.otherwise)
        for (row, _), weight in weights.items():
            clean[row] *= 1.0 - weight
        out.append(1.0 - clean)
    return np.concatenate([np.empty(0), *out])


def fit(sample: DataFrame) -> Lexicon:
    """Learn the lexicon inside a task from a bounded one-partition sample of (text, label)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            table = pa.Table.from_batches(batches)
            found = learn([t or "" for t in table["text"].to_pylist()], table["label"].to_numpy())
            rows = [("entry", e, w) for e, w in found.entries.items()]
            rows += [("harmless", w, 0.0) for w in sorted(found.harmless)] + [("otherwise", "", found.otherwise)]
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["kind", "word", "weight"])

    rows = sample.mapInArrow(releasing(run), "kind string, word string, weight double").collect()
    return Lexicon(
        {r.word: r.weight for r in rows if r.kind == "entry"},
        frozenset(r.word for r in rows if r.kind == "harmless"),
        next((r.weight for r in rows if r.kind == "otherwise"), 0.0))


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id and score of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, Automaton(lexicon.entries)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [batch.column(0), pa.array(document_scores(batch.column(1), *shared.value))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def harmless(docs: DataFrame, lexicon: Lexicon, below: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below a limit, with all their columns; only texts go through Python."""
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, Automaton(lexicon.entries)))

    @F.arrow_udf("double")
    def toxic(text: pa.Array) -> pa.Array:
        return pa.array(document_scores(text, *shared.value))

    return docs.where(toxic("text") < below)


def toxicity_scores(spark: SparkSession, sf_dir: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Toxicity of every document; one fold of five is kept out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    lexicon = fit(training_sample(docs, labels, "toxic", fold(F.col("doc_id"), 5) != 0, rows))
    return score(docs, lexicon).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
