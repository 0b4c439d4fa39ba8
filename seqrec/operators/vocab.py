"""Popularity-ranked vocabularies, encoding and decoding.

An item's index is its rank by falling frequency (ties by URI in code-point
order), starting at 0, per level. One vocabulary per level is fitted once and
passed to every later stage, so indices agree across dictionaries, sequences,
graphs and predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqrec.operators.joins import HOT_ITEMS, lookup_join
from seqrec.operators.ordinal import dense_ordinal


def item_popularity(occ: DataFrame) -> DataFrame:
    """``level, uri, freq``: occurrence rows per item, repeats included.

    The count is combined map-side, so a hot item costs one row per task
    before the shuffle.
    """
    return occ.groupBy("level", "uri").agg(F.count(F.lit(1)).alias("freq"))


def item_stats(occ: DataFrame) -> DataFrame:
    """``level, uri, freq, title``; title is the greatest non-NULL name seen."""
    return occ.groupBy("level", "uri").agg(
        F.count(F.lit(1)).alias("freq"), F.max("name").alias("title")
    )


def popularity_index(popularity: DataFrame) -> DataFrame:
    """Add ``idx``: 0-based by ``freq`` descending then ``uri``, per ``level``.

    Indices are exactly ``0..V-1`` per level.
    """
    ranked = dense_ordinal(
        popularity, [F.col("freq").desc(), F.col("uri").asc()], out="idx", group="level"
    )
    return ranked.withColumn("idx", F.col("idx").cast("int"))


def level_vocab(vocab: DataFrame, level: str) -> DataFrame:
    """``uri, idx`` (plus any other columns) of one level."""
    return vocab.where(F.col("level") == level).drop("level")


def encode(rows: DataFrame, vocab: DataFrame, level: str, uri_col: str = "uri") -> DataFrame:
    """Replace ``uri_col`` by the item's ``idx``; rows whose URI is unknown are dropped.

    A vocabulary of bounded size is broadcast; a larger one is joined with
    the most popular items salted (see :mod:`seqrec.operators.joins`).
    """
    lookup = level_vocab(vocab, level).select(F.col("uri").alias(uri_col), "idx")
    return lookup_join(rows, lookup, uri_col, F.col("idx") < HOT_ITEMS).drop(uri_col)


def decode(
    rows: DataFrame, vocab: DataFrame, level: str, idx_col: str = "idx", uri_col: str = "uri"
) -> DataFrame:
    """Replace ``idx_col`` by the item's URI; an unknown index raises an error naming it.

    Picks concentrate on popular items (fills come from the most popular);
    the lookup is broadcast or salted on them (see :mod:`seqrec.operators.joins`).
    """
    lookup = level_vocab(vocab, level).select(
        F.col("idx").alias(idx_col), F.col("uri").alias("_decoded")
    )
    joined = lookup_join(rows, lookup, idx_col, F.col(idx_col) < HOT_ITEMS, how="left")
    checked = F.when(
        F.col("_decoded").isNull(),
        F.raise_error(F.concat(F.lit(f"unknown {level} index: "), F.col(idx_col).cast("string"))),
    ).otherwise(F.col("_decoded"))
    return joined.withColumn(uri_col, checked).drop("_decoded", idx_col)


def distinct_uri_names(occ: DataFrame) -> DataFrame:
    """``level, uri, name``: each distinct pairing with a non-NULL name."""
    return occ.where(F.col("name").isNotNull()).select("level", "uri", "name").distinct()


def title_index(pairs: DataFrame, vocab: DataFrame) -> DataFrame:
    """``level, name, idx, uris``: the highest index among URIs seen with a name."""
    indexed = pairs.join(vocab.select("level", "uri", "idx"), ["level", "uri"])
    return indexed.groupBy("level", "name").agg(
        F.max("idx").alias("idx"), F.count(F.lit(1)).alias("uris")
    )


def lookup_tables(dictionary: DataFrame, titles: DataFrame) -> dict[str, DataFrame]:
    """The four lookup tables of every level, indices as decimal strings.

    ``dictionary`` has ``level, idx, uri, title``; ``titles`` is the output of
    :func:`title_index`.
    """
    idx_text = F.col("idx").cast("string")
    return {
        "index2uri": dictionary.select("level", idx_text.alias("index"), "uri"),
        "uri2index": dictionary.select("level", "uri", idx_text.alias("index")),
        "index2title": dictionary.where(F.col("title").isNotNull()).select(
            "level", idx_text.alias("index"), "title"
        ),
        "title2index": titles.select("level", F.col("name").alias("title"), idx_text.alias("index")),
    }


def popularity_pool(vocab: DataFrame, level: str, pool_size: int) -> DataFrame:
    """``idx, uri, freq`` of the ``pool_size`` most popular items (fewer if the level is smaller)."""
    return level_vocab(vocab, level).where(F.col("idx") < pool_size).select("idx", "uri", "freq")
