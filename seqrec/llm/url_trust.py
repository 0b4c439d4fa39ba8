"""Allow or block pages by url rules, and by how trust and distrust reach their hosts.

Rules name a host and the beginning of a path. They decide every page they fit.
For the rest, hosts are joined by edges: links from one host's pages to another
host, and the tie between a host and its parent domain, if that has pages. A host's distrust is its
personalised PageRank of blocked pages: the chance that a walk which starts there
and follows the links ends on one. Its trust is the chance that a walk against the
links ends on an allowed page. Both are shares of one walk, so they compare with
each other and with a fixed threshold, however many hosts link to the same place. A
host whose distrust exceeds its trust and reaches the threshold is blocked.

Edges are added up per pair of hosts before any round, so a host with a third of
all pages is one row here. Every few rounds the ranks are written to the shared
folder.

Defined results for odd input: a null url, or one without ``://``, has an empty
host and path, fits no rule and is allowed; a null html has no links; repeated
rows count as pages of their own; an empty table gives an empty result; extra
columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.session import fresh_folder


@dataclass(frozen=True)
class Rule:
    """A host with all its subdomains, the beginning of a path, and the verdict."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)

#: Chance that a walk goes on from a page without a rule, and the number of its steps.
DAMPING, ROUNDS = 0.85, 12
#: Rounds between two writes of the ranks.
ROUNDS_PER_WRITE = 4
#: A host is blocked from this distrust on, if it exceeds the host's trust. A host of
#: nothing but blocked pages has distrust 1, one that links only there ``DAMPING``, and
#: one with every other link there half of that. The margin is for rounding.
LEAST_DISTRUST = DAMPING / 2 - 1e-9

_URL = "(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?https?://([^/?#"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_address(pages: DataFrame) -> DataFrame:
    """``pages`` with the host and path of each url."""
    def part(n: int) -> Column:
        return F.coalesce(F.regexp_extract("url", _URL, n), F.lit(""))

    return pages.select("*", F.translate(part(1), _UPPER, _LOWER).alias("host"), part(2).alias("path"))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(str(r))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """(source, target, weight): links between hosts, and ties to the parent domain both ways."""
    links = pages.where("host <> ''").select("host", F.explode(
        F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("target")).select(
        F.col("host").alias("source"), F.translate("target", _UPPER, _LOWER).alias("target"))
    links = links.where("source <> target").groupBy("source", "target").agg(F.count("*").cast("double").alias("weight"))
    parent = F.regexp_replace("host", r"^[^.]*\.", "")
    hosts = pages.where("host <> ''").select("host").distinct()
    # a parent without pages is a suffix such as co.uk, and its hosts have nothing to do with each other
    ties = hosts.select("host", parent.alias("parent")).where("parent <> host").join(
        hosts.withColumnRenamed("host", "parent"), "parent")
    one = F.lit(1.0).alias("weight")
    return links.union(ties.select("host", "parent", one)).union(ties.select("parent", "host", one)).groupBy(
        "source", "target").agg(F.sum("weight").alias("weight"))


def propagate(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(host, trust, distrust) by personalised PageRank of ``seeds`` (host, trust, distrust).

    The seeds are shares of the host's pages. A walk stays at a host if it meets a
    page with a rule there, or else with chance 1 - ``DAMPING``, or if no edge leads on.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        folder = fresh_folder(spark, "host-trust")
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    # ranks move against the walk: from where it leads to the host where it starts
    forward = edges.select(F.lit("trust").alias("kind"), F.col("source").alias("from"), F.col("target").alias("to"), "weight")
    backward = edges.select(F.lit("distrust"), "target", "source", "weight")
    ways = forward.union(backward)
    steps = ways.groupBy("kind", "to").agg(F.sum("weight").alias("all"))
    ways = stored(ways.join(steps, ["kind", "to"]).select("kind", "from", "to", (F.col("weight") / F.col("all")).alias("share")))
    hosts = seeds.select("host").union(edges.select("source")).union(edges.select("target")).distinct()
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    start = hosts.join(seeds, "host", "left").select(
        "host", (DAMPING * (1 - trust - distrust)).alias("onward"),
        F.explode(F.create_map(F.lit("trust"), trust, F.lit("distrust"), distrust)).alias("kind", "seed"))
    leads = ways.select("kind", F.col("to").alias("host"), F.lit(True).alias("leads")).distinct()
    start = stored(start.join(leads, ["kind", "host"], "left").select(
        "kind", "host", "seed", F.when(F.col("leads"), F.col("onward")).otherwise(0.0).alias("onward")))
    ranks = start.select("kind", "host", F.col("seed").alias("rank"))
    for n in range(1, ROUNDS + 1):
        moved = ways.join(ranks.withColumnRenamed("host", "from"), ["kind", "from"]).groupBy(
            "kind", F.col("to").alias("host")).agg(F.sum(F.col("share") * F.col("rank")).alias("moved"))
        rank = (1 - F.col("onward")) * F.col("seed") + F.col("onward") * F.coalesce("moved", F.lit(0.0))
        ranks = start.join(moved, ["kind", "host"], "left").select("kind", "host", rank.alias("rank"))
        if n % ROUNDS_PER_WRITE == 0:
            ranks = stored(ranks)
    return ranks.groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "trust", F.col("rank"))).alias("trust"),
        F.sum(F.when(F.col("kind") == "distrust", F.col("rank"))).alias("distrust"))


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES, least_distrust: float = LEAST_DISTRUST) -> DataFrame:
    """Per row of ``pages``: page_id, host, path, rule, verdict, and the host's trust and distrust."""
    placed = with_address(pages.select("page_id", "url", "html")).withColumn(
        "fit", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.col("fit.verdict")
    seeds = placed.where("host <> ''").groupBy("host").agg(
        F.avg((verdict.eqNullSafe("allow")).cast("double")).alias("trust"),
        F.avg((verdict.eqNullSafe("block")).cast("double")).alias("distrust"))
    ranks = propagate(host_edges(placed), seeds)
    blocked = (F.col("distrust") >= least_distrust) & (F.col("distrust") > F.col("trust"))
    return placed.select("page_id", "host", "path", "fit").join(ranks, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce(verdict, F.when(blocked, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every page."""
    return judge(spark.read.parquet(f"{sf_dir}/pages.parquet"))
