"""Recover who speaks in a transcript, and render its turns in one canonical form.

A row of a transcript may hold several utterances, each begun by a speaker marker
such as ``User:``; rows may lack a speaker. Utterances are observations of a
hidden Markov model whose states are the roles: a marker or a given role, the
length, and whether a question is asked. Emissions and transitions are counted on
all rows whose role is known. The Viterbi path gives every utterance its role.

A conversation can be of any length, and any number of its rows may share a turn. All
utterances are written in order, and each conversation is cut into blocks by their
places in the files, so that no block is longer than another. Each block is
reduced to the best score between any two roles at its ends, and the blocks of one
file likewise to nine numbers. These are joined into a path over the files, then over
the blocks of each file, and at last every block is solved on its own.

Defined results for odd input: a null or empty text is an utterance without
words and is rendered empty; repeated rows are utterances of their own; a null
turn comes first; rows without a conv_id form one conversation; an empty table
gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqrec.session import fresh_folder

ROLES = ("system", "user", "assistant")
#: Names that transcripts give to the roles.
MARKERS = {
    "system": ("system", "instructions"),
    "user": ("user", "human", "customer", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a"),
}
#: Chance that a marker or a given role names the wrong speaker.
WRONG_MARKER = 0.01
#: Utterances in a block, at most.
BLOCK_SIZE = 64
#: Length classes, by doubling of characters.
LENGTHS = 16

_NAMES = "|".join(name for names in MARKERS.values() for name in names)
_MARKER = rf"(?i)^\s*[\[<*#]*\s*({_NAMES})\s*[\]>*]*\s*:\s*[*]*\s*"
_KEY = ["conv_id", "file", "block"]
#: The order of utterances; ``copy`` tells equal rows apart.
_ORDER = ["conv_id", "turn", "tie", "copy", "part"]
#: What the model sees of an utterance, as one number.
_CODE = f"CAST(((marked + 1) * {LENGTHS} + size) * 2 + asks AS INT)"


def _role_number(name: Column) -> Column:
    """0, 1, 2 for the name of a role; -1 otherwise."""
    found = F.lit(-1)
    for number, role in enumerate(ROLES):
        found = F.when(F.lower(F.trim(name)).isin(*MARKERS[role]), number).otherwise(found)
    return found


def utterances(rows: DataFrame) -> DataFrame:
    """(conv_id, turn, tie, copy, part, text, marked, size, asks): one row per utterance."""
    starts = rf"\n(?=\s*[\[<*#]*\s*(?i:{_NAMES})\s*[\]>*]*\s*:)"
    text = F.coalesce("text", F.lit(""))
    rows = rows.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("copy"))
    parts = rows.select("conv_id", "turn", "role", F.xxhash64("text", "role").alias("tie"), "copy",
                        F.posexplode(F.split(text, starts, -1)).alias("part", "piece"))
    named = F.regexp_extract("piece", _MARKER, 1)
    return parts.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), "tie", "copy", "part",
        F.regexp_replace("piece", _MARKER, "").alias("text"),
        F.when(named != "", _role_number(named)).otherwise(F.when(F.col("part") == 0, _role_number(F.col("role"))).otherwise(-1)).alias("marked"),
        F.least(F.floor(F.log2(F.length("piece") + 1)), F.lit(LENGTHS - 1)).cast("int").alias("size"),
        F.col("piece").rlike(r"\?\s*$").cast("int").alias("asks"))


def in_blocks(spoken: DataFrame) -> DataFrame:
    """``spoken`` written in order, with the ``file`` and ``place`` of each utterance and its ``block`` in the file."""
    spark = spoken.sparkSession
    folder = fresh_folder(spark, "utterances")
    spoken.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER).write.parquet(folder)
    place = F.col("_metadata.row_index")
    return spark.read.parquet(folder).select(
        "*", F.col("_metadata.file_name").alias("file"), place.alias("place"), F.floor(place / BLOCK_SIZE).alias("block"))


def with_last(spoken: DataFrame) -> DataFrame:
    """(conv_id, marked, last): ``last`` is the role marked before in the same conversation, null at its start."""
    this = F.struct("conv_id", "marked")
    ends = spoken.groupBy("file").agg(F.max_by(this, "place").alias("end"))
    before = ends.select("file", F.lag("end").over(Window.orderBy("file")).alias("before"))  # a row per file
    said = spoken.select("file", "conv_id", "marked", F.lag(this).over(Window.partitionBy("file").orderBy("place")).alias("previous"))
    last = F.coalesce("previous", "before")
    return said.join(F.broadcast(before), "file").select(
        "conv_id", "marked", F.when(last["conv_id"].eqNullSafe(F.col("conv_id")), last["marked"]).alias("last"))


def count_model(spoken: DataFrame) -> dict[str, np.ndarray]:
    """Log-probabilities counted on utterances with a known role: a few dozen numbers."""
    known = spoken.where("marked >= 0")
    size, asks = np.ones((3, LENGTHS)), np.ones((3, 2))
    for r in known.groupBy("marked", "size", "asks").count().collect():
        size[r["marked"], r["size"]] += r["count"]
        asks[r["marked"], r["asks"]] += r["count"]
    follow, start = np.ones((3, 3)), np.ones(3)
    for r in with_last(spoken).where("marked >= 0").groupBy("last", "marked").count().collect():
        if r["last"] is None:
            start[r["marked"]] += r["count"]
        elif r["last"] >= 0:
            follow[r["last"], r["marked"]] += r["count"]
    marked = np.full((3, 3), WRONG_MARKER / 2) + np.eye(3) * (1 - 1.5 * WRONG_MARKER)
    logs = {"size": size, "asks": asks, "follow": follow, "start": start, "marked": marked}
    return {k: np.log(v / v.sum(axis=-1, keepdims=True)) for k, v in logs.items()}


def emissions(model: dict[str, np.ndarray]) -> np.ndarray:
    """Log-probability of each utterance code under each role; see ``_CODE``."""
    marked = np.vstack([np.zeros(3), model["marked"].T])  # no marker tells nothing
    return (marked[:, None, None] + model["size"].T[None, :, None] + model["asks"].T[None, None]).reshape(-1, 3)


def between(emitted: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """Best score of a block from each role of its first utterance to each role of its last."""
    best = np.where(np.eye(3, dtype=bool), emitted[0], -np.inf)
    for e in emitted[1:]:
        best = (best[:, :, None] + follow[None]).max(axis=1) + e
    return best


def path(emitted: np.ndarray, follow: np.ndarray, first: int, last: int) -> np.ndarray:
    """The Viterbi path of a block whose first and last roles are given."""
    best = np.full(3, -np.inf)
    best[first] = emitted[0, first]
    back = []
    for e in emitted[1:]:
        steps = best[:, None] + follow
        back.append(steps.argmax(axis=0))
        best = steps.max(axis=0) + e
    roles = [last]
    for step in reversed(back):
        roles.append(step[roles[-1]])
    return np.array(roles[::-1])


def chain(blocks: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """What ``between`` gives for all of ``blocks`` (n, 3, 3) in a row."""
    best = blocks[0]
    for block in blocks[1:]:
        arrive = (best[:, :, None] + follow[None]).max(axis=1)
        best = (arrive[:, :, None] + block[None]).max(axis=1)
    return best


def ends(blocks: np.ndarray, follow: np.ndarray, start: np.ndarray, last: int | None = None) -> np.ndarray:
    """The first and last role of each block on the best path through ``blocks`` (n, 3, 3).

    ``start`` scores the role at the very beginning; the one at the end may be given.
    """
    arrive, back = start, []
    for block in blocks:
        steps = arrive[:, None] + block
        back.append(steps)
        arrive = (steps.max(axis=0)[:, None] + follow).max(axis=0)
    out = []
    if last is None:
        last = int(back[-1].max(axis=0).argmax())
    for n in range(len(blocks) - 1, -1, -1):
        first = int(back[n][:, last].argmax())
        out.append((first, last))
        if n:
            last = int((back[n - 1].max(axis=0) + follow[:, first]).argmax())
    return np.array(out[::-1])


def recover_roles(rows: DataFrame) -> DataFrame:
    """(conv_id, turn, part, role, text): every utterance with its recovered role."""
    spoken = in_blocks(utterances(rows))
    model = count_model(spoken)
    emitted, follow = emissions(model), model["follow"]

    @F.pandas_udf("array<double>")
    def block_scores(codes: pd.Series) -> pd.Series:
        return codes.map(lambda c: between(emitted[c], follow).ravel())

    @F.pandas_udf("array<double>")
    def file_scores(scores: pd.Series) -> pd.Series:
        return scores.map(lambda x: chain(np.reshape(x, (-1, 3, 3)), follow).ravel())

    @F.pandas_udf("array<int>")
    def file_ends(scores: pd.Series) -> pd.Series:
        return scores.map(lambda x: ends(np.reshape(x, (-1, 3, 3)), follow, model["start"]) @ np.array([3, 1]))

    @F.pandas_udf("array<int>")
    def block_ends(scores: pd.Series, border: pd.Series) -> pd.Series:
        only = np.where(np.eye(3, dtype=bool), 0.0, -np.inf)
        return pd.Series([ends(np.reshape(x, (-1, 3, 3)), follow, only[b // 3], b % 3) @ np.array([3, 1]) for x, b in zip(scores, border)])

    @F.pandas_udf("array<int>")
    def block_roles(codes: pd.Series, border: pd.Series) -> pd.Series:
        return pd.Series([path(emitted[c], follow, b // 3, b % 3) for c, b in zip(codes, border)])

    def in_order(*columns: str) -> Column:
        return F.sort_array(F.collect_list(F.struct("place", *columns)))

    spoken = spoken.withColumn("code", F.expr(_CODE))
    scores = spoken.groupBy(*_KEY).agg(in_order("code").alias("said")).select(*_KEY, block_scores("said.code").alias("scores"))
    # a row per conversation and file, and one per conversation with nine numbers a file
    files = scores.groupBy("conv_id", "file").agg(F.sort_array(F.collect_list(F.struct("block", "scores"))).alias("blocks"))
    outer = (files.select("conv_id", "file", file_scores(F.flatten("blocks.scores")).alias("scores"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("file", "scores"))).alias("files"))
             .select("conv_id", "files.file", file_ends(F.flatten("files.scores")).alias("border"))
             .select(F.col("conv_id").alias("c"), F.inline(F.arrays_zip("file", "border")).alias("f", "border")))
    borders = (files.join(outer, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("file") == F.col("f")))
               .select("c", "f", "blocks.block", block_ends(F.flatten("blocks.scores"), "border").alias("border"))
               .select("c", "f", F.inline(F.arrays_zip("block", "border")).alias("b", "border")))
    whole = spoken.groupBy(*_KEY).agg(in_order("turn", "part", "code", "text").alias("said"))
    whole = whole.join(borders, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("file") == F.col("f")) & (F.col("block") == F.col("b")))
    solved = whole.select("conv_id", "said", block_roles("said.code", "border").alias("roles"))
    name = F.element_at(F.array(*map(F.lit, ROLES)), F.col("x.role") + 1)
    return (solved.select("conv_id", F.explode(F.arrays_zip("said", F.col("roles").alias("role"))).alias("x"))
            .select("conv_id", "x.said.turn", "x.said.part", name.alias("role"), "x.said.text"))


def render(role: Column, text: Column) -> Column:
    """One canonical turn: the role in its own line, the trimmed text, an end mark."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), F.regexp_replace(text, r"^\s+|\s+$", ""), F.lit("\n<|end|>\n"))


def canonical_turns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every utterance of all conversations with its role, in canonical form."""
    found = recover_roles(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
    return found.select("conv_id", "turn", "part", "role", render(F.col("role"), F.col("text")).alias("rendered"))
