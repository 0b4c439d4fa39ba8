"""Jobs that follow what people call their playlists, and what they have added of late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqrec.operators import graph as G
from seqrec.operators import vocab as V
from seqrec.operators.joins import HOT_ITEMS, lookup_join
from seqrec.operators.occurrences import entries
from seqrec.plans.dump import Dump
from seqrec.session import cut_lineage, fresh_folder
from seqrec.sinks import files as sinks

HALF_LIFE_DAYS = 365.0


def plain_title(name: Column | str) -> Column:
    """A title in lower case with single spaces and none around it; NULL if nothing is left."""
    spaced = F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))
    return F.when(spaced != "", spaced)


def recommend_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """``pid, rank, track_uri, playlists``: up to ``k`` tracks per partial playlist by its title alone.

    Tracks are ranked by how many playlists of the same title hold them. The counts are
    per title and track, so a title that a third of all playlists share is spread over
    tasks by its tracks, and partial playlists with one title share one count. The best
    ``k`` tracks of a title, and as many more as a partial playlist has given tracks, are
    all that any of them can need.
    """
    dump = Dump(spark, folder)
    wanted = dump.challenge.select(
        "pid", plain_title("name").alias("title"), F.array_compact(F.array_distinct("tracks.track_uri")).alias("given")
    ).where("title IS NOT NULL")
    titles = wanted.select("title").distinct()
    named = dump.slices.select("pid", plain_title("name").alias("title"), "tracks").join(titles, "title", "left_semi")
    held = named.select("pid", "title", F.explode("tracks.track_uri").alias("uri")).where("uri IS NOT NULL").distinct()
    counts = held.groupBy("title", "uri").agg(F.count(F.lit(1)).alias("playlists"))
    vocab = V.level_vocab(dump.vocab_for("track"), "track").select("uri", "idx")
    counted = lookup_join(counts, vocab, "uri", F.col("idx") < HOT_ITEMS)

    most = dump.params.k + (wanted.agg(F.max(F.size("given"))).first()[0] or 0)
    best = Window.partitionBy("title").orderBy(F.desc("playlists"), "idx")
    lists = counted.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most)
    ranked = lists.groupBy("title").agg(F.array_sort(F.collect_list(F.struct("place", "uri", "playlists"))).alias("tracks"))
    unseen = F.filter("tracks", lambda t: ~F.array_contains("given", t["uri"]))
    picks = wanted.join(ranked, "title").select("pid", F.posexplode(F.slice(unseen, 1, dump.params.k)).alias("at", "t"))
    return picks.select("pid", (F.col("at") + 1).alias("rank"), F.col("t.uri").alias("track_uri"), F.col("t.playlists").alias("playlists"))


def build_recency_graph(spark: SparkSession, folder: str, half_life: float = HALF_LIFE_DAYS, out: str | None = None) -> DataFrame:
    """``src, dst, score``: the track graph in which a pair's weight halves every ``half_life`` days.

    A pair came together when the later of its tracks joined the playlist, which
    ``playlist_additions`` tells (``pid, track_uri, added_at``). A track without a time
    counts as old as the oldest addition. The unweighted graph is stored beside the result.
    """
    out = out or fresh_folder(spark, "recency_graph")
    dump = Dump(spark, folder)
    vocab = dump.vocab_for("track")
    added = spark.read.schema("pid long, track_uri string, added_at timestamp").parquet(f"{dump.folder}/playlist_additions.parquet")
    oldest, newest = added.agg(F.unix_micros(F.min("added_at")), F.unix_micros(F.max("added_at"))).first()
    joined = added.where("added_at IS NOT NULL").groupBy("pid", F.col("track_uri").alias("uri")).agg(
        F.unix_micros(F.min("added_at")).alias("time"))

    # each place of a sequence carries the item and when it joined
    placed = entries(dump.slices, "pos", "track_uri").withColumnRenamed("track_uri", "uri").where("uri IS NOT NULL").distinct()
    timed = placed.join(joined, ["pid", "uri"], "left").withColumn("time", F.coalesce("time", F.lit(oldest).cast("long"), F.lit(0)))
    coded = V.encode(timed, vocab, "track")
    places = F.array_sort(F.collect_set(F.struct("pos", "idx", "time")))
    sequences = coded.groupBy("pid").agg(F.transform(places, lambda p: F.struct(p["idx"].alias("idx"), p["time"].alias("time"))).alias("items"))
    pairs = cut_lineage(G.pairs_by_distance(sequences, dump.params.weights, []).select(
        F.col("src.idx").alias("src"), F.col("dst.idx").alias("dst"), "weight", F.greatest("src.time", "dst.time").alias("time")))
    plain = pairs.groupBy("src", "dst").agg(F.sum("weight").cast("long").alias("score"))
    sinks.write_edges(plain, f"{out}/plain", "track")
    days = (F.lit(newest or 0) - F.col("time")) / F.lit(86_400e6)
    recent = pairs.groupBy("src", "dst").agg(F.sum(F.col("weight") * F.pow(F.lit(0.5), days / half_life)).alias("score"))
    sinks.write_edges(recent, f"{out}/recent", "track")
    return spark.read.schema("src int, dst int, score double").parquet(f"{out}/recent/level=track")
