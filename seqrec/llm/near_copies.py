"""Group near copies: documents whose sets of word shingles overlap by 85% or more.

Documents with the same set are one node, however many there are. Every node has a
MinHash signature, and is posted under its coordinate-value pairs, as in an
inverted index. Two nodes above the similarity threshold agree on nearly all
coordinates, so it is enough to post each node under its few rarest pairs: a pair
that nobody shares needs no posting, and passages that many documents share stand
last and are skipped.

A posting list can be long where thousands of near copies meet, and comparing all
of them with each other would take the square of their number. So links are
found in two rounds:

1. Every node is compared with one node of each of its lists, the most typical
   one. Collisions of the two signatures are counted, pairs above the match
   threshold are confirmed on the full sets, and confirmed links are merged into
   components. This settles nearly all of a group of copies.
2. Lists that still hold several components are searched for links between them.
   Their nodes are joined on their rarest shingles under the size, position and
   difference bounds of the threshold, which no linked pair can miss.

No link between two groups is lost once a pair shares a posting, and links inside
a component are not spelled out. A pair exactly at the threshold shares no posting
with a probability below one in ten thousand.

Defined results for odd input: a null or empty text, or one without words, has no
shingles and is linked with nothing; a text of one or two words has them as its
only shingle; repeated rows share a component; a null doc_id joins its group but
never names it; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqrec.llm import words
from seqrec.llm.components import components
from seqrec.llm.memory import releasing
from seqrec.session import fresh_folder

#: Words in a shingle.
SHINGLE = 3
#: Least overlap of two linked sets, in percent of their union.
SIMILARITY = 85
#: Coordinates of a signature.
COORDINATES = 48
#: Hash buckets that tell common shingles from rare ones; any number gives the same links.
BUCKETS = 1 << 18
#: Bits that tell which documents' full sets are wanted (8 MB, whatever the input); any number gives the same links.
BITS = 1 << 26
#: Numbers of 64 bits in a sketch of a set; with more of them, fewer large sets are compared in vain.
SKETCH = 8
#: Bytes of a row group of full sets; small ones need little memory to write.
ROW_GROUP = 16 << 20

_SEEDS = np.random.default_rng(20).integers(1, 1 << 63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(similarity: int) -> int:
    """Coordinates that a candidate pair must share.

    Four standard deviations below what a pair at the threshold shares on average.
    """
    share = similarity / 100
    return int(COORDINATES * share - 4 * (COORDINATES * share * (1 - share)) ** 0.5)


def shingles(column: pa.Array, size: int = SHINGLE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of rows: the first row, each row's bounds, and the hashes of its distinct shingles."""
    for block in words.blocks(column, lower=True):
        single = block.hashes()
        starts, _ = words.windows(block.bounds, size)
        hashes, row = words.window_hashes(single, starts, size), block.row[starts]
        for n in range(1, size):  # shorter texts are one shingle
            short = np.flatnonzero(np.diff(block.bounds) == n)
            hashes = np.concatenate([hashes, words.window_hashes(single, block.bounds[short], n)])
            row = np.concatenate([row, short])
        order = np.lexsort((hashes, row))
        hashes, row = hashes[order], row[order]
        new = np.ones(len(row), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
        hashes, row = hashes[new], row[new]
        yield block.first, np.searchsorted(row, np.arange(block.rows + 1)), hashes


def _set_ids(bounds: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One number per set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(hashes + np.uint64(7)))])
    return words.mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def signatures(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, set_id and its signature, a list of COORDINATES numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bounds, hashes in shingles(batch.column(1), size):
                n = len(bounds) - 1
                full = np.flatnonzero(np.diff(bounds))
                least = np.zeros((n, COORDINATES), np.int32)
                if len(full):
                    for i, seed in enumerate(_SEEDS):
                        mixed = ((hashes ^ (hashes >> np.uint64(31))) * seed) >> np.uint64(32)
                        least[full, i] = np.minimum.reduceat(mixed.astype(np.uint32), bounds[full]).view(np.int32)
                places = np.arange(n + 1, dtype=np.int32) * COORDINATES
                yield pa.record_batch([
                    batch.column(0).slice(first, n), pa.array(np.diff(bounds)), pa.array(_set_ids(bounds, hashes)),
                    pa.ListArray.from_arrays(pa.array(places), pa.array(least.ravel())),
                ], names=["doc_id", "n_shingles", "set_id", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        releasing(run), "doc_id long, n_shingles long, set_id long, signature array<int>")


def postings(sets: DataFrame, matches: int) -> DataFrame:
    """(token, set_id, typical): each set under the rarest coordinate-value pairs it shares.

    ``typical`` is larger the more sets share the coordinates of this one.
    """
    place = F.shiftleft(F.col("place").cast("long"), 32)
    tokens = sets.select("set_id", F.posexplode("signature").alias("place", "value")).select(
        "set_id", place.bitwiseOR(F.col("value").cast("long").bitwiseAND(F.lit(0xFFFFFFFF))).alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    own = Window.partitionBy("set_id")
    return (tokens.join(shared, "token")
            .withColumn("rank", F.row_number().over(own.orderBy("sets", "token")))
            .withColumn("typical", F.sum("sets").over(own))
            .withColumn("unshared", F.lit(COORDINATES) - F.count("*").over(own))
            .where(F.col("rank") + F.col("unshared") <= COORDINATES - matches + 1)
            .select("token", "set_id", "typical"))


def maybe_wanted(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose doc_id is in ``wanted``, and a few others.

    Each wanted doc_id sets one of BITS bits, which go to every task as at most
    BITS / 32768 bitmaps of 4 KB. So the other texts need not be shuffled.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(BITS))
    bitmaps = (wanted.select(bit.alias("bit")).selectExpr("bit div 32768 AS part", "bit % 32768 AS place")
               .repartition("part").groupBy("part").agg(F.bitmap_construct_agg("place").alias("bits")))
    octet = "CAST(conv(hex(substring(bits, CAST(bit % 32768 div 8 AS INT) + 1, 1)), 16, 10) AS INT)"
    return (texts.withColumn("bit", bit).join(F.broadcast(bitmaps), F.expr("bit div 32768 = part"))
            .where(f"shiftright({octet}, CAST(bit % 8 AS INT)) & 1 = 1").select(texts.columns))


def full_sets(docs: DataFrame, wanted: DataFrame, size: int = SHINGLE) -> DataFrame:
    """(set_id, n, shingles) of each set in ``wanted`` (doc_id, set_id), stored by set_id.

    Sets are shuffled once, to be stored in buckets. Joins on set_id then read them
    where they are, and only pairs move.
    """
    spark = docs.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, bounds, hashes in shingles(batch.column(0), size):
                column = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.record_batch([pa.array(_set_ids(bounds, hashes)), pa.array(np.diff(bounds)), column],
                                      names=["set_id", "n", "shingles"])

    texts = maybe_wanted(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), wanted)
    sets = (texts.select("text").mapInArrow(releasing(run), "set_id long, n long, shingles array<long>")
            .join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]))
    folder = fresh_folder(spark, "sets")
    name = "sets_" + folder.rsplit("-", 1)[1]
    (sets.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "set_id").sortBy("set_id")
     .option("path", folder).option("parquet.block.size", ROW_GROUP).saveAsTable(name))
    return spark.table(name)


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The pairs (a, b) whose full sets overlap enough."""
    left = sets.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("s_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("s_b"))
    both = F.size(F.array_intersect("s_a", "s_b"))
    return pairs.join(left, "a").join(right, "b").where(
        both * 100 >= (F.col("n_a") + F.col("n_b") - both) * similarity).select("a", "b").distinct()


def bucket_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all ``sets`` fall into each of BUCKETS hash buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy() & (BUCKETS - 1), minlength=BUCKETS)
        met = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(met), pa.array(counts[met])], names=["bucket", "n"])

    rows = sets.select("shingles").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def sketches(row: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """Per row SKETCH numbers; a bit is set if an odd number of the row's ``hashes`` falls on it.

    What two sets share cancels out, so their sketches differ in no more bits than the sets in hashes.
    """
    bit = (hashes.view(np.uint64) >> np.uint64(32)) % np.uint64(64 * SKETCH)
    found = np.zeros((rows, SKETCH), np.uint64)
    np.bitwise_xor.at(found, (row, (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
    return found.view(np.int64)


def rarest_shingles(sets: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """(set_id, n, shingle, left, sketch): the shingles at which a set must meet any set it is linked with.

    Shingles are ordered by how full their hash bucket is, so that common ones
    come last. ``left`` counts the shingles from this one on.
    """
    shared = sets.sparkSession.sparkContext.broadcast(bucket_counts(sets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = batch.column(1).flatten().to_numpy(), batch.column(1).offsets.to_numpy().astype(np.int64)
            bounds = bounds - bounds[0]
            row, n = np.repeat(np.arange(len(batch)), np.diff(bounds)), np.repeat(np.diff(bounds), np.diff(bounds))
            order = np.lexsort((hashes, shared.value[hashes & (BUCKETS - 1)], row))
            left = bounds[1:][row] - np.arange(len(row))
            early = left * 100 >= n * similarity
            ids, sketch = batch.column(0).to_numpy(), sketches(row, hashes, len(batch))[row[early]]
            places = np.arange(len(sketch) + 1, dtype=np.int32) * SKETCH
            yield pa.record_batch(
                [pa.array(ids[row[early]]), pa.array(n[early]), pa.array(hashes[order][early]), pa.array(left[early]),
                 pa.ListArray.from_arrays(pa.array(places), pa.array(sketch.ravel()))],
                names=["set_id", "n", "shingle", "left", "sketch"])

    return sets.select("set_id", "shingles").mapInArrow(
        releasing(run), "set_id long, n long, shingle long, left long, sketch array<long>")


def between_components(sets: DataFrame, labels: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Pairs (a, b) of sets from different components that may reach the threshold.

    ``labels`` (set_id, component) says which sets to search. A linked pair meets
    at a shingle early enough in both sets to leave room for the overlap it needs,
    and its sketches differ in no more bits than the sets may in shingles. Many sets
    that are alike, but not alike enough, thus give hardly any pairs.
    """
    early = rarest_shingles(sets, similarity).join(labels, "set_id")
    need = f"(a.n + b.n) * {similarity}"
    differing = " + ".join(f"bit_count(a.sketch[{i}] ^ b.sketch[{i}])" for i in range(SKETCH))
    return early.alias("a").join(early.alias("b"), F.expr(
        "a.shingle = b.shingle AND a.component <> b.component AND (a.n < b.n OR a.n = b.n AND a.set_id < b.set_id)"
        f" AND a.n * 100 >= b.n * {similarity}"
        f" AND a.left * {100 + similarity} >= {need} AND b.left * {100 + similarity} >= {need}"
        f" AND ({differing}) * {100 + similarity} <= (a.n + b.n) * {100 - similarity}"
    )).select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct()


def near_copies(docs: DataFrame, size: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and kept, true for one document of each component."""
    spark, matches = docs.sparkSession, least_matches(similarity)

    def store(df: DataFrame, name: str) -> DataFrame:
        folder = fresh_folder(spark, name)
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    signed = store(signatures(docs, size), "signatures")
    sets = signed.where("n_shingles > 0").select("set_id", "signature").distinct()
    posts = store(postings(sets, matches), "postings")

    # round 1: each node with the most typical node of its lists
    centre = posts.groupBy("token").agg(F.max_by("set_id", F.struct("typical", "set_id")).alias("b"), F.count("*").alias("n"))
    pairs = store(posts.join(centre.where("n > 1"), "token").select(F.col("set_id").alias("a"), "b").where("a <> b").distinct(), "pairs")
    known = sets.join(pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct(), "set_id", "left_semi")
    equal = F.size(F.filter(F.zip_with("x", "y", lambda x, y: x == y), lambda same: same))
    likely = (pairs.join(known.select(F.col("set_id").alias("a"), F.col("signature").alias("x")), "a")
              .join(known.select(F.col("set_id").alias("b"), F.col("signature").alias("y")), "b")
              .where(equal >= matches).select("a", "b"))
    met = posts.join(centre.where("n > 1").select("token"), "token", "left_semi").select("set_id").distinct()
    wanted = store(signed.join(met, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "wanted")
    whole = full_sets(docs, wanted, size)
    links = store(confirmed(likely, whole, similarity), "links")
    merged = components(links)

    # round 2: links between the components that still share a list
    labelled = posts.join(merged, F.col("set_id") == F.col("node"), "left").select(
        "token", "set_id", F.coalesce("component", "set_id").alias("component"))
    mixed = labelled.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    open_ = labelled.join(mixed, "token", "left_semi").select("set_id", "component").distinct()
    more = store(confirmed(store(between_components(whole, open_, similarity), "pairs"), whole, similarity), "links")
    final = components(merged.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    grouped = signed.join(final, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    names = grouped.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("name"), F.count("*").alias("n"))
    named = grouped.join(names.where("n > 1").select("component", "name"), "component", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("name", "doc_id")).otherwise(F.col("doc_id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among all documents."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
