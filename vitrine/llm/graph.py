"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import staged


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``): the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its greater
    neighbours to its smallest one, then its smaller neighbours. Links never
    outnumber the input, and each round is written, so the rounds, which grow
    with the logarithm of the longest chain, don't pile up in one plan.
    """
    def ordered(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = staged(ordered(links), "links")
    before, now = None, state(links)
    while before != now:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        greater = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = greater.groupBy("a").agg(F.min("b").alias("low"))
        smaller = greater.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = staged(ordered(smaller.unionByName(lowest.withColumnRenamed("low", "b"))), "links")
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
