"""Find personal data, and the words that give it away.

Four kinds have a fixed form: mail addresses, IP addresses, card numbers and
phone numbers. Taking those out is not enough when the words around them point to
the same person. So the corpus is counted: how many documents hold a word, and in
how many of them it stands beside one particular address or number. A word that
makes one protected value much likelier than chance, and likelier than not,
discloses it. Such words become spans of their own kind wherever they stand, also
far from the value or in documents without it, to be generalised, or removed where
they give the value away almost surely.

Everything is DataFrame expressions; only the few matches and their neighbours
are shuffled, one count per word, and the places of disclosing words.

Defined results for odd input: a null or empty text has no spans; equal rows get
equal spans; copies of a text support a disclosure only once; an empty table
gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.session import fresh_folder

#: The kinds with a fixed form, in the order in which equal starts are listed; words come last.
EMAIL, IP, CARD, PHONE = "email", "ip", "card", "phone"
KINDS = (EMAIL, IP, CARD, PHONE)
TERM = "term"

# Possessive repeats and the look-behinds only keep the matcher from trying again
# what cannot succeed: a match starts where a run starts, or where the last match ended.
PATTERNS = {
    EMAIL: r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    CARD: r"[0-9](?:[\x20-]?[0-9])++",
    PHONE: r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Characters on either side of a match whose words may disclose it.
WINDOW = 40
#: Letters of a word that can disclose something, at least.
WORD = r"(?<=[^\p{L}])\p{L}{4,}+(?=[^\p{L}])"
#: Up to so many disclosing words are sent to all tasks instead of shuffled.
BROADCAST_WORDS = 1_000_000
#: A word discloses a value if it stands beside it in so many different texts,
LEAST_TEXTS = 2
#: if that is this share of all documents with the word,
LEAST_SHARE = 0.5
#: and if the word tells at least so many bits about the value.
LEAST_BITS = 4.0
#: From this share on a word is removed instead of generalised.
REMOVED_SHARE = 0.9

_SPANS = "array<struct<start:int,end:int,found:string>>"


def matches(text: Column, pattern: str | Column) -> Column:
    """Leftmost non-overlapping matches with their places in code points, end exclusive."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(gaps, found, lambda g, f: F.struct(g.alias("gap"), f.alias("found")))
    return F.aggregate(pairs, start, step, lambda done: done["spans"])


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def fixed_forms(text: Column) -> Column:
    """All valid matches of the fixed kinds, by start and then kind."""
    valid = {
        EMAIL: lambda m: F.lit(True),
        IP: lambda m: m["found"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        CARD: lambda m: F.length(_digits(m["found"])).between(12, 19) & F.call_function("luhn_check", _digits(m["found"])),
        PHONE: lambda m: F.length(_digits(m["found"])).between(9, 15),
    }
    worth_a_look = {EMAIL: text.contains("@"), PHONE: text.contains("+")}

    def spans(order: int, kind: str) -> Column:
        found = F.when(worth_a_look.get(kind, F.lit(True)), matches(text, PATTERNS[kind])).otherwise(F.array().cast(_SPANS))
        return F.transform(F.filter(found, valid[kind]), lambda m: F.struct(
            m["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
            m["end"].alias("end"), m["found"].alias("found")))

    return F.array_sort(F.concat(*(spans(order, kind) for order, kind in enumerate(KINDS))))


def neighbours(text: Column, spans: Column) -> Column:
    """The words beside each span: the value they stand beside, the word, and its place."""
    def beside(span: Column) -> Column:
        left = F.greatest(span["start"] - WINDOW, F.lit(0))
        # a space stands for the edge of the text; a word cut by the window's edge does not count
        before = F.when(left == 0, " ").otherwise("")
        near = matches(F.concat(before, F.substring(text, left + 1, span["end"] - left + WINDOW), F.when(
            span["end"] + WINDOW >= F.length(text), " ").otherwise("")), WORD)
        left = left - F.length(before)
        placed = F.transform(near, lambda w: F.struct(
            span["found"].alias("value"), F.lower(w["found"]).alias("word"),
            (w["start"] + left).alias("start"), (w["end"] + left).alias("end")))
        return F.filter(placed, lambda w: (w["end"] <= span["start"]) | (w["start"] >= span["end"]))

    return F.flatten(F.transform(spans, beside))


def distinct_words(text: Column) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{4,}+"), F.lit(0)))


def word_counts(docs: DataFrame) -> DataFrame:
    """In how many documents each word occurs, by the word's hash."""
    found = distinct_words(F.col("text"))
    return (docs.select(F.explode(found).alias("word")).groupBy(F.xxhash64("word").alias("_word"))
            .agg(F.count("*").alias("documents")))


def disclosures(beside: DataFrame, counts: DataFrame, n_documents: int) -> DataFrame:
    """(value, word, share) for words that disclose a value beyond the thresholds."""
    pairs = beside.groupBy("value", "word").agg(
        F.countDistinct("copy").alias("together"), F.countDistinct("text_hash").alias("texts"))
    holding = beside.groupBy("value").agg(F.countDistinct("copy").alias("with_value"))
    known = pairs.where(F.col("texts") >= LEAST_TEXTS).join(holding, "value").join(
        counts, F.xxhash64("word") == F.col("_word"))
    share = F.col("together") / F.col("documents")
    bits = F.log2(share * n_documents / F.col("with_value"))
    return known.where((share >= LEAST_SHARE) & (bits >= LEAST_BITS)).select("value", "word", share.alias("share"))


def disclosing_places(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(row, terms): all places of the words of ``known`` (word, share) in the documents that hold any."""
    known = F.broadcast(known) if known.count() <= BROADCAST_WORDS else known
    row = F.xxhash64("doc_id", "text").alias("row")
    held = docs.select(row, F.explode(distinct_words(F.col("text"))).alias("word")).join(known, "word").groupBy("row").agg(
        F.map_from_entries(F.collect_set(F.struct("word", "share"))).alias("shares"))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.map_keys("shares"), "|"), F.lit(r")(?!\p{L})"))
    texts = docs.select(row, "text").join(held, "row").dropDuplicates(["row"])
    return texts.select("row", F.transform(matches(F.col("text"), pattern), lambda w: F.struct(
        w["start"].alias("start"), F.lit(len(KINDS)).alias("order"),
        F.when(F.try_element_at("shares", F.lower(w["found"])) >= REMOVED_SHARE, f"{TERM}-removed").otherwise(TERM).alias("kind"),
        w["end"].alias("end"), F.lower(w["found"]).alias("found"))).alias("terms"))


def find(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, ``row`` (a hash of id and text), ``base`` and ``spans``.

    ``base`` lists the fixed kinds and ``spans`` also the disclosing words, as
    structs of start, order, kind, end and found.
    """
    spark = docs.sparkSession
    whole = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    stored = fresh_folder(spark, "personal-data")
    (whole.select("doc_id", "text", fixed_forms(text).alias("base"))
     .select("doc_id", F.monotonically_increasing_id().alias("copy"), F.xxhash64("doc_id", "text").alias("row"), F.xxhash64("text").alias("text_hash"), "base",
             F.when(F.size("base") > 0, neighbours(text, F.col("base"))).alias("near"))
     .write.parquet(stored))
    rows = spark.read.parquet(stored)
    # repeated rows count one by one here, as they do among all documents
    beside = rows.select("copy", "text_hash", F.explode("near").alias("n")).select("copy", "text_hash", "n.*")
    known = disclosures(beside, word_counts(whole), rows.count())
    words = fresh_folder(spark, "disclosing-words")
    known.groupBy("word").agg(F.max("share").alias("share")).write.parquet(words)
    terms = disclosing_places(whole, spark.read.parquet(words))
    none = F.filter("base", lambda s: F.lit(False))
    # a word inside a value goes with the value
    free = F.filter("terms", lambda t: ~F.exists("base", lambda s: (t["start"] < s["end"]) & (s["start"] < t["end"])))
    return rows.join(terms, "row", "left").select(
        "doc_id", "row", "base", F.array_sort(F.concat("base", F.coalesce(free, none))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitise(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with personal data in ``text`` replaced.

    A value becomes its kind in brackets, a disclosing word ``[term]``; words that
    give a value away almost surely are removed. Of overlapping spans the first
    one counts. A null text stays null.
    """
    found = find(docs).select(F.col("row").alias("_row"), F.col("spans").alias("_spans")).where(F.size("_spans") > 0)
    text = F.coalesce(F.col("d.text"), F.lit(""))

    def step(done: Column, span: Column) -> Column:
        mark = F.when(span["kind"] == f"{TERM}-removed", F.lit("")).otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] < done["at"], done).otherwise(
            F.struct(span["end"].alias("at"), F.concat(done["text"], kept, mark).alias("text")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate("_spans", start, step, lambda done: F.concat(
        done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    keyed = F.xxhash64(F.col("d.doc_id").cast("long"), text)
    columns = [F.when(F.col("_spans").isNull(), F.col("d.text")).otherwise(clean).alias("text") if c == "text"
               else F.col(f"d.`{c}`") for c in docs.columns]
    return docs.alias("d").join(found.dropDuplicates(["_row"]), keyed == F.col("_row"), "left").select(*columns)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
