"""Runnable jobs: each takes a session and a folder of tables and returns a DataFrame.

The folder holds ``playlists.parquet`` (one row per playlist per source file),
``challenge_playlists.parquet`` (partial playlists to continue) and
``challenge_holdouts.parquet`` (their hidden tracks). Jobs that store files
write them to a fresh folder below the session's checkpoint folder and return
what they read back, so the result shows what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.functions.columns import is_slice_name
from seqrec.operators import graph as G
from seqrec.operators import recommend as R
from seqrec.operators import sequences as S
from seqrec.operators import stats as ST
from seqrec.operators import vocab as V
from seqrec.operators.joins import HOT_ITEMS, lookup_join
from seqrec.operators.ordinal import dense_ordinal
from seqrec.operators.occurrences import entries, level_occurrences, occurrences
from seqrec.params import LEVELS, Params
from seqrec.plans.dump import Dump
from seqrec.session import cut_lineage, fresh_folder
from seqrec.sinks import files as sinks
from seqrec.sinks.graph_store import GraphStore
from seqrec.sinks.neighbours import read_neighbours
from seqrec.sources import files as sources

# Default predicate of the filtered projection: playlists edited since 2017 (UTC).
DEFAULT_CONDITION = "modified_at >= TIMESTAMP '2017-01-01 00:00:00 UTC'"
# Parameters of the submission header line.
SUBMISSION_TEAM = "demo"
SUBMISSION_EMAIL = "demo@example.invalid"
TOP_FOLLOWERS = 10


# --- sources and files ---------------------------------------------------------

def select_slice_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every source file of the dump, whether it is a slice, its rows and playlists."""
    return ST.source_files(Dump(spark, folder).playlists)


def first_slices(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The development sample: the first ``n`` slice files by name, with their row counts."""
    files = ST.source_files(Dump(spark, folder).slices)
    return ST.first_files(files, n)


def slice_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """One row per slice entry and level with a URI: pid, pos, level, uri, name."""
    return Dump(spark, folder).occurrences()


def filtered_projection(spark: SparkSession, folder: str, condition: str = DEFAULT_CONDITION) -> DataFrame:
    """Track entries (pid, pos, track_uri) of slice rows that satisfy ``condition``."""
    rows = Dump(spark, folder).slices
    if condition:
        rows = rows.filter(condition)
    return entries(rows, "pos", "track_uri")


def catalog_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """One row sizing the dump: files, rows, playlists, entries, distinct items."""
    return ST.catalog_statistics(Dump(spark, folder).slices)


def grouped_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct playlists per artist (NULL artists form one group)."""
    holding = entries(Dump(spark, folder).slices, "artist_uri").select("pid", "artist_uri").distinct()
    return holding.groupBy("artist_uri").agg(F.count("*").alias("playlists"))


def validate_slices(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-file defect counts; quarantines non-slice rows and entries without a track URI.

    Writes ``rejected_rows`` (rows of non-slice files, with their file),
    ``rejected_entries`` (pid, pos, slice_file of entries with a NULL track URI)
    and ``clean`` (all other rows, unchanged) below ``out``.
    """
    out = out or fresh_folder(spark, "validate_slices")
    playlists = Dump(spark, folder).playlists
    slice_ok = is_slice_name("slice_file")
    playlists.where(~slice_ok).write.mode("overwrite").parquet(f"{out}/rejected_rows")
    bad = playlists.where(slice_ok).select("pid", "slice_file", F.explode("tracks").alias("e"))
    bad.where(F.col("e.track_uri").isNull()).select("pid", F.col("e.pos").alias("pos"), "slice_file").write.mode(
        "overwrite"
    ).parquet(f"{out}/rejected_entries")
    playlists.where(slice_ok).write.mode("overwrite").parquet(f"{out}/clean")
    return ST.file_defects(playlists)


def latest_playlist_versions(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The newest version of every playlist, upserted into a table keyed by pid."""
    from seqrec.sinks.tables import KeyedTable

    store = KeyedTable(spark, table or fresh_folder(spark, "latest_versions"), key="pid")
    store.upsert_latest(ST.latest_versions(Dump(spark, folder).slices))
    return store.read()


# --- vocabulary ----------------------------------------------------------------

def item_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per (level, uri), repeats included."""
    dump = Dump(spark, folder)
    return V.item_popularity(occurrences(dump.slices, dump.params.levels, names=False))


def popularity_index(spark: SparkSession, folder: str) -> DataFrame:
    """Dense popularity index per level: level, uri, idx, freq."""
    return Dump(spark, folder).vocab.select("level", "uri", "idx", "freq")


def track_playlist_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per track: entries and distinct playlists holding it."""
    occ = level_occurrences(Dump(spark, folder).slices, "track")
    return occ.groupBy("uri").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("pid").alias("playlists")
    )


def top_tracks_by_artist(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Each artist's ``n`` most frequent tracks."""
    rows = entries(Dump(spark, folder).slices, "artist_uri", "track_uri").where(
        F.col("artist_uri").isNotNull() & F.col("track_uri").isNotNull()
    )
    counts = rows.groupBy("artist_uri", "track_uri").agg(F.count(F.lit(1)).alias("entries"))
    return ST.top_per_group(counts, "artist_uri", "track_uri", "entries", n)


def distinct_uri_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (level, uri, name) with a non-NULL name."""
    return V.distinct_uri_names(Dump(spark, folder).occurrences())


def title_index_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Title-to-index per level: the highest index among URIs seen with a name."""
    dump = Dump(spark, folder)
    return V.title_index(V.distinct_uri_names(dump.name_counts), dump.dictionary)


def name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Names carried by two or more distinct URIs, with their entry counts."""
    named = Dump(spark, folder).name_counts.where(F.col("name").isNotNull())
    per_name = named.groupBy("level", "name").agg(
        F.count(F.lit(1)).alias("uris"), F.sum("n").cast("long").alias("entries")
    )
    return per_name.where(F.col("uris") >= 2).select("level", "name", "uris", "entries")


def uri_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Items seen under two or more spellings, with the most common one."""
    per_pair = Dump(spark, folder).name_counts.where(F.col("name").isNotNull())
    per_uri = per_pair.groupBy("level", "uri").agg(
        F.count(F.lit(1)).alias("names"),
        F.min_by("name", F.struct((-F.col("n")).alias("m"), F.col("name"))).alias("canonical"),
    )
    return per_uri.where(F.col("names") >= 2)


def build_lookup_dictionaries(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fit the vocabulary of every level and write the four lookup tables per level."""
    out = out or fresh_folder(spark, "dictionaries")
    dump = Dump(spark, folder)
    vocab = dump.dictionary
    titles = V.title_index(V.distinct_uri_names(dump.name_counts), vocab)
    sinks.write_dictionaries(V.lookup_tables(vocab, titles), out)
    return vocab.select("level", "idx", "uri", "freq", "title")


def dictionary_file_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lookup tables, read them back with fixed schemas and join them."""
    out = fresh_folder(spark, "dictionaries")
    build_lookup_dictionaries(spark, folder, out)
    i2u = sources.read_dictionary(spark, out, "index2uri")
    i2t = sources.read_dictionary(spark, out, "index2title")
    u2i = sources.read_dictionary(spark, out, "uri2index")
    t2i = sources.read_dictionary(spark, out, "title2index")
    joined = (
        i2u.join(i2t, ["level", "index"], "left")
        .join(u2i.withColumnRenamed("index", "uri_index"), ["level", "uri"], "left")
        .join(t2i.withColumnRenamed("index", "title_index"), ["level", "title"], "left")
    )
    return joined.select(
        "level",
        F.col("index").cast("int").alias("idx"),
        "uri",
        "title",
        F.col("uri_index").cast("int").alias("uri_idx"),
        F.col("title_index").cast("int").alias("title_idx"),
    )


def popularity_pool(spark: SparkSession, folder: str) -> DataFrame:
    """The most popular tracks that fill continuations."""
    dump = Dump(spark, folder)
    return V.popularity_pool(dump.vocab_for("track"), "track", dump.params.pool_size)


# --- sequences -----------------------------------------------------------------

def encode_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Track occurrences with URIs replaced by vocabulary indices."""
    return Dump(spark, folder).encoded("track")


def assemble_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each playlist's ordered list of track indices."""
    return Dump(spark, folder).sequences("track")


def playlist_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of sequence lengths."""
    return S.length_histogram(Dump(spark, folder).sequences("track"))


def encode_sequence_shards(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sequences numbered in pid order and written in shards of ``shard_rows``."""
    out = out or fresh_folder(spark, "sequences")
    dump = Dump(spark, folder)
    sharded = S.assign_shards(dump.sequences("track"), dump.params.shard_rows)
    sinks.write_sequence_shards(sharded, out)
    return sharded.select("pid", "shard", "items")


def encode_artist_album_shards(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """``level, pid, shard, items``: playlists as lists of artists and of albums, in shards like those of tracks.

    Each level has its own vocabulary and its own numbering, written to ``<out>/level=<level>``.
    """
    out = out or fresh_folder(spark, "level_sequences")
    dump = Dump(spark, folder, Params(levels=("artist", "album")))
    parts = []
    for level in dump.params.levels:
        sharded = S.assign_shards(dump.sequences(level), dump.params.shard_rows)
        sinks.write_sequence_shards(sharded, f"{out}/level={level}")
        parts.append(sharded.select(F.lit(level).alias("level"), "pid", "shard", "items"))
    return parts[0].union(parts[1])


def sequence_file_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sequence shards and read every shard file back."""
    out = fresh_folder(spark, "sequences")
    encode_sequence_shards(spark, folder, out)
    return sources.read_sequence_shards(spark, out)


# --- graph ---------------------------------------------------------------------

def forward_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every weighted forward pair of every sequence, before summing."""
    dump = Dump(spark, folder)
    return G.forward_pairs(dump.sequences("track"), dump.params.weights)


def _build_graph(spark: SparkSession, folder: str, level: str, out: str | None) -> DataFrame:
    out = out or fresh_folder(spark, "graph")
    dump = Dump(spark, folder)
    sinks.write_edges(G.cooccurrence(dump.sequences(level), dump.params.weights), out, level)
    return sources.read_edges(spark, out, level)


def build_track_graph(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The track co-occurrence graph, stored clustered by source."""
    return _build_graph(spark, folder, "track", out)


def build_artist_graph(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The artist co-occurrence graph (self-pairs are common)."""
    return _build_graph(spark, folder, "artist", out)


def build_album_graph(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The album co-occurrence graph."""
    return _build_graph(spark, folder, "album", out)


def graph_file_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Store the track graph by level and load it back."""
    return build_track_graph(spark, folder)


def graph_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per level: edges, total score, self-edges, nodes."""
    dump = Dump(spark, folder)
    dump.fit_all_levels()
    parts = [
        G.graph_summary(G.cooccurrence(dump.sequences(level), dump.params.weights)).select(
            F.lit(level).alias("level"), "*"
        )
        for level in LEVELS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_neighbours(spark: SparkSession, folder: str, n: int = TOP_FOLLOWERS) -> DataFrame:
    """Each track's ``n`` best followers."""
    return G.top_neighbours(Dump(spark, folder).graph("track"), n)


def top_predecessors(spark: SparkSession, folder: str, n: int = TOP_FOLLOWERS) -> DataFrame:
    """Each track's ``n`` best predecessors."""
    return G.top_predecessors(Dump(spark, folder).graph("track"), n)


def neighbour_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Out-degree, in-degree and out-score per track."""
    return G.node_degrees(Dump(spark, folder).graph("track"))


def top_followers_named(spark: SparkSession, folder: str, n: int = TOP_FOLLOWERS) -> DataFrame:
    """The ``n`` best followers of every track, with URIs and titles."""
    dump = Dump(spark, folder)
    vocab = dump.level_dictionary("track")
    ranked = G.top_neighbours(dump.graph("track"), n)
    src = V.decode(ranked, vocab, "track", idx_col="src", uri_col="src_uri")
    titles = V.level_vocab(vocab, "track").select(F.col("idx").alias("dst"), F.col("title").alias("dst_title"))
    dst = V.decode(src.join(titles, "dst", "left"), vocab, "track", idx_col="dst", uri_col="dst_uri")
    return dst.select("src_uri", "rank", "dst_uri", "dst_title", "score")


def first_slices_graph(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The track graph of the first ``n`` slice files, with its own vocabulary."""
    base = Dump(spark, folder)
    files = ST.first_files(ST.source_files(base.slices), n).select("slice_file")
    # n file names at most, pushed down to the scan
    sample = base.slices.where(F.col("slice_file").isin([r.slice_file for r in files.collect()]))
    dump = Dump(spark, folder, base.params, playlists=sample)
    return G.cooccurrence(dump.sequences("track"), dump.params.weights)


def graph_store(spark: SparkSession, folder: str, out: str | None = None) -> GraphStore:
    """The track graph of all slice playlists, stored so that playlists can join and leave it."""
    dump = Dump(spark, folder)
    store = GraphStore(spark, out or fresh_folder(spark, "graph_store"), dump.params.weights)
    store.add(dump.sequences("track"), "slices")
    return store


def merge_graph_increment(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the graph of the older half of the slice files, then add the newer half's pairs to it."""
    dump = Dump(spark, folder)
    names = dense_ordinal(dump.slices.select("slice_file").distinct(), [F.col("slice_file").asc()], out="_n")
    middle = names.where(F.col("_n") == names.count() // 2).first()
    store = GraphStore(spark, out or fresh_folder(spark, "graph_store"), dump.params.weights)
    if middle is None:
        return store.edges()
    is_new, vocab = F.col("slice_file") >= middle.slice_file, dump.vocab_for("track")
    for batch, rows in (("older", dump.slices.where(~is_new)), ("newer", dump.slices.where(is_new))):
        store.add(S.assemble(V.encode(level_occurrences(rows, "track"), vocab, "track")), batch)
    return store.edges()


# --- queries and continuation ----------------------------------------------------

def encode_challenge_queries(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Seed indices of every partial playlist; writes the headerless query file."""
    out = out or fresh_folder(spark, "queries")
    queries = Dump(spark, folder).queries("track")
    sinks.write_queries(queries, out)
    return queries


def query_file_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the query file and read it back by position."""
    out = fresh_folder(spark, "queries")
    encode_challenge_queries(spark, folder, out)
    return sources.read_queries(spark, out)


def unknown_seed_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per partial playlist: given tracks, those that cannot be encoded, and whether it is cold."""
    dump = Dump(spark, folder)
    given = dump.challenge.select("pid", F.size("tracks").cast("int").alias("given"))
    report = given.join(dump.queries("track").select("pid", "num_unknown"), "pid")
    return report.select(
        "pid", "given", F.col("num_unknown").alias("unknown"), (F.col("given") == F.col("num_unknown")).alias("cold")
    )


def challenge_bucket_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Workload per seed-count bucket: queries, cold starts, unknown seeds, hidden tracks."""
    dump = Dump(spark, folder)
    report = unknown_seed_report(spark, folder)
    rows = dump.challenge.select("pid", "num_samples", "num_holdouts").join(report, "pid")
    return rows.groupBy("num_samples").agg(
        F.count(F.lit(1)).alias("queries"),
        F.count(F.when(F.col("cold"), 1)).alias("cold"),
        F.sum("unknown").cast("long").alias("unknown_seeds"),
        F.sum("num_holdouts").cast("long").alias("holdouts"),
    )


def holdout_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per partial playlist: hidden tracks, those in the vocabulary, those among its seeds."""
    dump = Dump(spark, folder)
    known = V.level_vocab(dump.vocab_for("track"), "track").select(
        F.col("uri").alias("track_uri"), F.lit(True).alias("_known"), "idx"
    )
    seeds = (
        dump.challenge.select("pid", F.explode("tracks.track_uri").alias("track_uri"))
        .where(F.col("track_uri").isNotNull())
        .distinct()
        .withColumn("_seed", F.lit(True))
    )
    hidden = lookup_join(
        dump.holdouts.select("pid", "track_uri"), known, "track_uri", F.col("idx") < HOT_ITEMS, how="left"
    ).drop("idx").join(seeds, ["pid", "track_uri"], "left")
    per = hidden.groupBy("pid").agg(
        F.count(F.lit(1)).alias("holdouts"),
        F.count("_known").alias("known"),
        F.count("_seed").alias("in_seeds"),
    )
    rows = dump.challenge.select("pid").join(per, "pid", "left")
    return rows.select(
        "pid", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["holdouts", "known", "in_seeds"]]
    )


def shuffled_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Every partial playlist's own permutation of the popularity pool."""
    dump = Dump(spark, folder)
    size = min(dump.params.pool_size, dump.vocab_size("track"))
    return R.pool_ranks(dump.challenge.select("pid"), size, dump.params.seed)


def cold_start_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Seeds after cold start: queries without seeds take their first pool items."""
    dump = Dump(spark, folder)
    size = min(dump.params.pool_size, dump.vocab_size("track"))
    return R.with_cold_start(dump.queries("track").select("pid", "seeds"), size, dump.params)


def recent_seed_window(spark: SparkSession, folder: str) -> DataFrame:
    """The seeds the first round visits: the newest ``window``, newest first."""
    dump = Dump(spark, folder)
    return dump.queries("track").select("pid", S.recent_window("seeds", dump.params.window).alias("recent"))


def candidate_neighbours(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Per query and distinct seed: ranked neighbours that are not seeds of the query.

    ``stored`` names a folder of neighbour lists written for the same playlists.
    """
    dump = Dump(spark, folder)
    size = min(dump.params.pool_size, dump.vocab_size("track"))
    seeded = R.with_cold_start(dump.queries("track").select("pid", "seeds"), size, dump.params)
    edges = read_neighbours(spark, stored) if stored else dump.graph("track")
    return R.candidate_rows(R.candidate_lists(seeded, edges, dump.params, R.seed_bound(seeded, dump.params), scores=True))


def recommend_continuations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Up to ``k`` tracks per partial playlist; writes the predictions file."""
    out = out or fresh_folder(spark, "predictions")
    Dump(spark, folder).recommendations("track").write.mode("overwrite").parquet(f"{out}/picks")
    picks = spark.read.schema(R.PICKS).parquet(f"{out}/picks")
    sinks.write_predictions(picks, f"{out}/predictions")
    return picks


def recommend_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Continuation at artist level, over the artist graph."""
    return Dump(spark, folder).recommendations("artist")


def recommend_albums(spark: SparkSession, folder: str) -> DataFrame:
    """Continuation at album level, over the album graph."""
    return Dump(spark, folder).recommendations("album")


def prediction_file_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write predictions, read them back and recover ranks."""
    out = fresh_folder(spark, "predictions")
    picks = Dump(spark, folder).recommendations("track")
    sinks.write_predictions(picks, out)
    return sources.read_predictions(spark, out)


def recommendation_origin_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per query: picks by origin, rounds used, and whether the list fell short."""
    dump = Dump(spark, folder)
    return R.origin_summary(dump.challenge, dump.recommendations("track"), dump.params.k)


def decode_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Recommended indices mapped back to track URIs; an unknown index is an error."""
    dump = Dump(spark, folder)
    vocab = dump.vocab_for("track")
    picks = cut_lineage(dump.recommendations("track").select("pid", "rank", "idx"))
    known = V.level_vocab(vocab, "track").select("idx")
    first = picks.join(known, "idx", "left_anti").orderBy("pid", "rank").limit(1).collect()
    if first:
        raise ValueError(
            f"unknown track index {first[0]['idx']} (query {first[0]['pid']}, rank {first[0]['rank']})"
        )
    return V.decode(picks, vocab, "track", uri_col="track_uri").select("pid", "rank", "track_uri")


def export_submission(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The submission lines (header, then one line per query); writes one CRLF file."""
    out = out or fresh_folder(spark, "submission")
    dump = Dump(spark, folder)
    decoded = V.decode(
        dump.recommendations("track").select("pid", "rank", "idx"), dump.vocab_for("track"), "track"
    )
    header = f"team_info,main,{SUBMISSION_TEAM},{SUBMISSION_EMAIL}"
    lines = sinks.submission_lines(decoded, dump.challenge, dump.params.k, header)
    sinks.write_submission(lines, out)
    return lines


def recommend_end_to_end(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Raw playlists and partial playlists to decoded picks, writing every intermediate once."""
    out = out or fresh_folder(spark, "end_to_end")
    dump = Dump(spark, folder)
    vocab = dump.vocab_for("track")
    vocab.write.mode("overwrite").parquet(f"{out}/vocabulary")
    sinks.write_edges(dump.graph("track"), f"{out}/graph", "track")
    sinks.write_queries(dump.queries("track"), f"{out}/queries")
    picks = R.recommend(
        sources.read_queries(spark, f"{out}/queries"),
        sources.read_edges(spark, f"{out}/graph", "track"),
        dump.vocab_size("track"),
        dump.params,
    )
    picks.write.mode("overwrite").parquet(f"{out}/picks")
    stored = spark.read.parquet(f"{out}/picks")
    sinks.write_predictions(stored, f"{out}/predictions")
    decoded = V.decode(stored, vocab, "track", uri_col="track_uri")
    header = f"team_info,main,{SUBMISSION_TEAM},{SUBMISSION_EMAIL}"
    lines = sinks.submission_lines(
        decoded.withColumnRenamed("track_uri", "uri"), dump.challenge, dump.params.k, header
    )
    sinks.write_submission(lines, f"{out}/submission")
    return decoded.select("pid", "rank", "track_uri", "origin")


def evaluate_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """R-precision, NDCG and clicks per partial playlist against its hidden tracks."""
    from seqrec.operators.evaluate import score_picks

    dump = Dump(spark, folder)
    picks = recommend_end_to_end(spark, folder).select("pid", "rank", "track_uri")
    return score_picks(picks, dump.holdouts, dump.challenge.select("pid"), dump.params.k)


def resume_recommendations(
    spark: SparkSession, folder: str, stored: str, params: Params = Params()
) -> DataFrame:
    """Continue only queries without stored output, append them, and return the whole output.

    ``stored`` is the Parquet folder of an interrupted run (``pid, rank, idx,
    origin, round``). Rerunning finds no pending query and appends nothing.
    """
    dump = Dump(spark, folder, params)
    done = spark.read.schema(R.PICKS).parquet(stored).select("pid").distinct()
    pending = dump.queries("track").select("pid", "seeds").join(done, "pid", "left_anti")
    picks = R.recommend(pending, dump.graph("track"), dump.vocab_size("track"), dump.params)
    picks.write.mode("append").parquet(stored)
    return spark.read.schema(R.PICKS).parquet(stored)


def graph_law_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per level: the graph's total score beside the closed-form total over sequence lengths.

    The two agree exactly when no pair was lost or counted twice.
    """
    dump = Dump(spark, folder)
    dump.fit_all_levels()
    parts = []
    for level in LEVELS:
        seqs = dump.sequences(level)
        built = G.cooccurrence(seqs, dump.params.weights).select(
            F.col("score").alias("built"), F.lit(0).cast("long").alias("law")
        )
        law = G.expected_total_score(seqs, dump.params.weights).select(
            F.lit(0).cast("long").alias("built"), F.col("total_score").alias("law")
        )
        both = built.unionByName(law).agg(
            F.sum("built").cast("long").alias("total_score"), F.sum("law").cast("long").alias("expected_score")
        )
        parts.append(
            both.select(
                F.lit(level).alias("level"),
                "total_score",
                "expected_score",
                (F.col("total_score") == F.col("expected_score")).alias("consistent"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def seed_graph_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per partial playlist: distinct seeds after cold start, and how many have any out-edge.

    Queries whose seeds have no edges are continued from the popularity fill
    alone; this shows which ones and how many seeds carry the continuation.
    """
    dump = Dump(spark, folder)
    size = min(dump.params.pool_size, dump.vocab_size("track"))
    seeded = R.with_cold_start(dump.queries("track").select("pid", "seeds"), size, dump.params)
    seeds = seeded.select("pid", F.explode(F.array_distinct("seeds")).alias("seed"))
    sources = dump.graph("track").select(F.col("src").alias("seed")).distinct().withColumn("_linked", F.lit(1))
    marked = seeds.join(sources, "seed", "left")
    per = marked.groupBy("pid").agg(
        F.count(F.lit(1)).alias("distinct_seeds"), F.count("_linked").alias("linked_seeds")
    )
    rows = seeded.select("pid").join(per, "pid", "left")
    return rows.select(
        "pid",
        F.coalesce("distinct_seeds", F.lit(0)).cast("int").alias("distinct_seeds"),
        F.coalesce("linked_seeds", F.lit(0)).cast("int").alias("linked_seeds"),
    )
