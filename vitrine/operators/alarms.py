"""Alarms while a shop's site fails: raised on many failures among its latest fetches, cleared after none.

Whether a fetch raises or clears depends on the fetches just before it, and the
alarm in force on the last one that did either. Both are found piece by piece:
a shop's fetches are numbered, cut into pieces of a few thousand that overlap by
one look-back, and only the fetches at which a piece turns meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECE = 4096


def numbered(fetches: DataFrame) -> DataFrame:
    """``fetches`` with ``place``, their position in the shop, and ``failures``, the shop's failures up to them.

    Fetches are counted by minute first, so that no task orders all fetches of a shop.
    """
    rows = fetches.withColumn("minute", F.date_trunc("minute", "fetched_at"))
    order = Window.partitionBy("shop", "minute").orderBy("fetched_at", "page_id").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("shop").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = rows.groupBy("shop", "minute").agg(F.count("*").alias("n"), F.sum("failed").alias("f")).select(
        "shop", "minute", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_before") for name in "nf"])
    placed = rows.withColumn("n", F.count("*").over(order)).withColumn("f", F.sum("failed").over(order))
    return placed.join(minutes, ["shop", "minute"]).select(
        *fetches.columns, (F.col("n") + F.col("n_before") - 1).alias("place"), (F.col("f") + F.col("f_before")).alias("failures"))


def shop_alarms(fetches: DataFrame, latest: int = 20, most: int = 3) -> DataFrame:
    """Alarms over ``fetches`` (``shop, page_id, fetched_at, failed``), each fetch given once, ``failed`` 0 or 1.

    One opens when ``most`` of the ``latest`` fetches of a shop failed and
    closes when none did. ``fetches`` and ``failures`` count from the opening
    fetch up to the closing one, without it; ``closed_at`` is null while open.
    """
    rows = numbered(fetches)
    piece = F.floor(F.col("place") / PIECE)
    guards = rows.where(F.pmod("place", F.lit(PIECE)) >= PIECE - latest + 1).withColumn("piece", piece + 1).withColumn("guard", F.lit(True))
    pieces = rows.withColumn("piece", piece).withColumn("guard", F.lit(False)).unionByName(guards)
    in_piece = Window.partitionBy("shop", "piece").orderBy("place")
    recent = F.sum("failed").over(in_piece.rowsBetween(1 - latest, 0))
    signal = F.when(recent >= most, True).when(recent == 0, False)
    signals = pieces.withColumn("alarm", signal).where("NOT guard AND alarm IS NOT NULL")

    def turns(df: DataFrame, window) -> DataFrame:
        return df.withColumn("last", F.lag("alarm").over(window)).where("last IS NULL OR last != alarm").drop("last")

    by_shop = Window.partitionBy("shop").orderBy("place")
    turned = turns(turns(signals, in_piece), by_shop)
    ends = rows.groupBy("shop").agg(F.count("*").alias("all_fetches"), F.sum("failed").alias("all_failures"))
    following = [F.lead(name).over(by_shop).alias(f"next_{name}") for name in ("place", "fetched_at", "failures", "failed")]
    return turned.select("*", *following).where("alarm").join(ends, "shop").select(
        "shop", "page_id", F.col("fetched_at").alias("opened_at"), F.col("next_fetched_at").alias("closed_at"),
        (F.coalesce("next_place", "all_fetches") - F.col("place")).cast("bigint").alias("fetches"),
        (F.coalesce(F.col("next_failures") - F.col("next_failed"), F.col("all_failures"))
         - F.col("failures") + F.col("failed")).cast("bigint").alias("failures"))
