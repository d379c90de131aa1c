"""URL filtering: path rules first, then trust and distrust spread over the link graph of hosts.

Rules decide the pages they fit. For the others, hosts whose pages the rules
mostly allow are trusted seeds and hosts whose pages they mostly block are
distrusted ones. Trust follows links (a good site links to good sites);
distrust goes against them (who links to a bad site is suspect). Both are
personalised PageRanks, computed together over weighted host edges.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import staged

# Hosts that a page names in absolute or scheme-relative links.
LINKED_HOSTS = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Allows or blocks urls of a domain and its subdomains whose path starts with ``path``."""

    domain: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``(length, rule, verdict)`` of the longest rule that fits, or null."""
    fitting = [
        F.when(
            ((host == rule.domain) | host.endswith(f".{rule.domain}")) & path.startswith(rule.path),
            F.struct(F.lit(len(rule.domain + rule.path)).alias("length"),
                     F.lit(rule.domain + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
        for rule in rules
    ]
    return F.array_max(F.array(*fitting))


def host_edges(pages: DataFrame) -> DataFrame:
    """``source, target, links``: how many links lead from one host to another; own links don't count."""
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINKED_HOSTS), 1)).alias("target"))
    links = links.select(F.col("host").alias("source"), F.translate("target", UPPER, LOWER).alias("target"))
    return links.where("source != '' AND source != target").groupBy("source", "target").agg(F.count("*").alias("links"))


def spread(edges: DataFrame, seeds: DataFrame, damping: float, rounds: int) -> DataFrame:
    """Personalised PageRank of each kind of seed: ``kind, host, score``.

    ``seeds`` has ``kind, host, score``, where the scores of a kind are its
    restart shares; ``edges`` has ``kind, source, target, weight``, where the
    weights that leave a source sum to one. Every round is written, so a lost
    executor costs part of one round.
    """
    scores = seeds
    for _ in range(rounds):
        moved = edges.join(scores.withColumnRenamed("host", "source"), ["kind", "source"]).select(
            "kind", F.col("target").alias("host"), (F.col("weight") * F.col("score") * damping).alias("score"))
        restarted = seeds.withColumn("score", F.col("score") * (1 - damping))
        scores = staged(moved.unionByName(restarted).groupBy("kind", "host").agg(F.sum("score").alias("score")), "rank")
    return scores


def judge(pages: DataFrame, rules: list[Rule], damping: float = 0.85, rounds: int = 8,
          distrusted_from: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url, html``).

    ``verdict`` is the longest fitting rule's. Where none fits, the page is
    blocked when distrust makes up more than ``distrusted_from`` of what its
    host has gathered, and allowed otherwise; so is a host that gathered none.
    Null urls and html count as empty; repeated rows stay repeated.
    """
    judged = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = fitting_rule(F.col("host"), F.col("path"), rules)

    decided = judged.withColumn("verdict", ruled["verdict"]).where("host != ''").groupBy("host").agg(
        F.avg((F.coalesce("verdict", F.lit("")) == "allow").cast("double")).alias("trust"),
        F.avg((F.coalesce("verdict", F.lit("")) == "block").cast("double")).alias("distrust"))
    seeds = decided.select("host", F.expr("stack(2, 'trust', trust, 'distrust', distrust) AS (kind, share)")).where("share > 0.5")
    totals = seeds.groupBy("kind").agg(F.count("*").alias("n"))
    seeds = staged(seeds.join(F.broadcast(totals), "kind").select("kind", "host", (1 / F.col("n")).alias("score")), "seeds")

    links = staged(host_edges(judged), "host-edges")
    both = links.select(F.lit("trust").alias("kind"), "source", "target", "links").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "links"))
    leaving = both.groupBy("kind", "source").agg(F.sum("links").alias("leaving"))
    edges = staged(both.join(leaving, ["kind", "source"]).select(
        "kind", "source", "target", (F.col("links") / F.col("leaving")).alias("weight")), "weighted-edges")

    gathered = spread(edges, seeds, damping, rounds).groupBy("host").agg(
        F.sum("score").alias("all"), F.sum(F.when(F.col("kind") == "distrust", F.col("score"))).alias("distrust"))
    bad = gathered.where(F.col("distrust") > distrusted_from * F.col("all")).select("host", F.lit("block").alias("by_graph"))

    return judged.select("page_id", "host", "path", ruled.alias("fit")).join(bad, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "by_graph", F.lit("allow")).alias("verdict"))
