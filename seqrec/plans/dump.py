"""Shared intermediate results of one run over a folder of tables.

A :class:`Dump` builds each intermediate (vocabulary, sequences, graph,
queries) at most once per run, so a job that composes several stages shares
one vocabulary across all of them, as indices must agree.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.operators import graph as G
from seqrec.operators import recommend as R
from seqrec.operators import sequences as S
from seqrec.operators import vocab as V
from seqrec.operators.joins import HOT_ITEMS, lookup_join
from seqrec.operators.occurrences import entry_fields, level_occurrences, occurrences
from seqrec.params import Params
from seqrec.session import cut_lineage
from seqrec.sources.playlists import read_challenge, read_holdouts, read_playlists, slice_rows


class Dump:
    """The tables of one folder: ``playlists``, ``challenge_playlists``, ``challenge_holdouts``."""

    def __init__(self, spark: SparkSession, folder: str, params: Params = Params(), playlists: DataFrame | None = None,
                 challenge: DataFrame | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.params = params
        self._playlists = playlists
        self._challenge = challenge
        self._sequences: dict[str, DataFrame] = {}
        self._graphs: dict[str, DataFrame] = {}
        self._queries: dict[str, DataFrame] = {}
        self._vocab_size: dict[str, int] = {}

    # --- sources -----------------------------------------------------------
    @cached_property
    def playlists(self) -> DataFrame:
        if self._playlists is not None:
            return self._playlists
        return read_playlists(self.spark, f"{self.folder}/playlists.parquet")

    @cached_property
    def slices(self) -> DataFrame:
        return slice_rows(self.playlists)

    @cached_property
    def challenge(self) -> DataFrame:
        if self._challenge is not None:
            return self._challenge
        return read_challenge(self.spark, f"{self.folder}/challenge_playlists.parquet")

    @cached_property
    def holdouts(self) -> DataFrame:
        return read_holdouts(self.spark, f"{self.folder}/challenge_holdouts.parquet")

    # --- vocabulary --------------------------------------------------------
    def occurrences(self, levels=None) -> DataFrame:
        return occurrences(self.slices, levels or self.params.levels)

    @cached_property
    def name_counts(self) -> DataFrame:
        """``level, uri, name, n``: entries per exact (URI, name) pairing, NULL names included.

        One map-side combined pass over the entries; every name-based figure
        (titles, title index, clashes, spelling variants) derives from it.
        """
        counts = self.occurrences().groupBy("level", "uri", "name").agg(F.count(F.lit(1)).alias("n"))
        return cut_lineage(counts)

    @cached_property
    def dictionary(self) -> DataFrame:
        """``level, uri, idx, freq, title`` for every level (one shared fit, names read)."""
        stats = self.name_counts.groupBy("level", "uri").agg(
            F.sum("n").alias("freq"), F.max("name").alias("title")
        )
        return V.popularity_index(stats)

    @cached_property
    def vocab(self) -> DataFrame:
        """``level, uri, idx, freq`` for every level; the dictionary's when already built."""
        if "dictionary" in self.__dict__:
            return self.dictionary
        counts = V.item_popularity(occurrences(self.slices, self.params.levels, names=False))
        return V.popularity_index(counts)

    def level_dictionary(self, level: str) -> DataFrame:
        """``level, uri, idx, freq, title`` of one level."""
        if "dictionary" in self.__dict__:
            return self.dictionary.where(F.col("level") == level)
        key = f"_dictionary_{level}"
        if key not in self.__dict__:
            self.__dict__[key] = V.popularity_index(V.item_stats(occurrences(self.slices, [level])))
        return self.__dict__[key]

    @cached_property
    def track_vocab(self) -> DataFrame:
        """``level, uri, idx, freq`` of the track level only (no names read)."""
        counts = V.item_popularity(
            level_occurrences(self.slices, "track").withColumn("level", F.lit("track"))
        )
        return V.popularity_index(counts)

    def fit_all_levels(self) -> DataFrame:
        """Fit one vocabulary for every level now, so later stages of any level share it."""
        return self.vocab

    def vocab_for(self, level: str) -> DataFrame:
        """The vocabulary that holds ``level``, reusing whatever this run already fitted."""
        for name in ("dictionary", "vocab"):
            if name in self.__dict__:
                return self.__dict__[name]
        if f"_dictionary_{level}" in self.__dict__:
            return self.__dict__[f"_dictionary_{level}"]
        return self.track_vocab if level == "track" else self.vocab

    def vocab_size(self, level: str) -> int:
        if level not in self._vocab_size:
            self._vocab_size[level] = R.vocabulary_size(self.vocab_for(level), level)
        return self._vocab_size[level]

    # --- sequences and graph -----------------------------------------------
    def encoded(self, level: str) -> DataFrame:
        """``pid, pos, idx`` of every slice entry whose URI is known."""
        return V.encode(level_occurrences(self.slices, level), self.vocab_for(level), level)

    def sequences(self, level: str = "track") -> DataFrame:
        if level not in self._sequences:
            self._sequences[level] = S.assemble(self.encoded(level))
        return self._sequences[level]

    def graph(self, level: str = "track") -> DataFrame:
        """The level's edges, materialised once in the checkpoint folder."""
        if level not in self._graphs:
            edges = G.cooccurrence(self.sequences(level), self.params.weights)
            self._graphs[level] = cut_lineage(edges)
        return self._graphs[level]

    # --- queries -----------------------------------------------------------
    def queries(self, level: str = "track") -> DataFrame:
        """``pid, seeds, num_unknown`` for every partial playlist (seeds may be empty)."""
        if level not in self._queries:
            given = self.challenge.select(
                "pid", F.posexplode_outer(entry_fields("pos", f"{level}_uri")).alias("at", "e")
            ).select("pid", "at", F.col("e.pos").alias("pos"), F.col(f"e.{level}_uri").alias("uri"))
            lookup = V.level_vocab(self.vocab_for(level), level).select("uri", "idx")
            joined = lookup_join(given, lookup, "uri", F.col("idx") < HOT_ITEMS, how="left")
            per = joined.groupBy("pid").agg(
                F.array_sort(
                    F.collect_list(F.when(F.col("idx").isNotNull(), F.struct("pos", "idx")))
                ).alias("_seeds"),
                F.count(F.when(F.col("at").isNotNull() & F.col("idx").isNull(), 1)).alias("num_unknown"),
            )
            self._queries[level] = per.select(
                "pid",
                F.transform("_seeds", lambda x: x["idx"]).alias("seeds"),
                F.col("num_unknown").cast("int"),
            )
        return self._queries[level]

    def recommendations(self, level: str = "track") -> DataFrame:
        """``pid, rank, idx, origin, round`` for every partial playlist."""
        return R.recommend(
            self.queries(level).select("pid", "seeds"),
            self.graph(level),
            self.vocab_size(level),
            self.params,
        )
