"""Which version of every product the store holds once repeats are removed and exports merged in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.broadcast import bounded
from ..sources.exports import decoded_lines
from ..sources.tables import Crawl
from .catalog import start_text


def exported_versions(c: Crawl) -> DataFrame:
    """``(id, shop, url, run_id)`` of one export line per id: the main export's first, then the standby's.

    Exports name no run; it is the one that started at the product's insert date.
    """
    lines = (decoded_lines(c.exports).withColumn("source", F.lit(0))
             .unionByName(decoded_lines(c.backup_exports).withColumn("source", F.lit(1))))
    rank = F.when(F.col("ok"), F.struct("source", "line_no"))
    first = lines.groupBy("id").agg(F.min_by(F.struct("shop_name", "url", "inserted"), rank).alias("p"),
                                    F.min(rank).alias("rank"))
    rows = first.where(F.when(F.col("id").isNotNull(), F.col("rank")).isNotNull())
    runs = bounded(c.runs.groupBy(start_text(c.spark).alias("inserted")).agg(F.min("run_id").alias("run_id")))
    return rows.select("id", F.col("p.shop_name").alias("shop"), "p.url", "p.inserted") \
               .join(runs, "inserted", "left").drop("inserted")


def store_versions(c: Crawl) -> DataFrame:
    """Per product id, the version held for its shop and URL, that version's run, and how many there are.

    A stored version goes before an exported one, then the earliest run, then
    the smallest id. A product without shop or URL is the only version of itself.
    """
    stored = c.stored.select("id", "shop", F.col("metaInformation.url").alias("url"), "run_id")
    exported = exported_versions(c).join(stored.select("id"), "id", "left_anti")
    pool = c.stage("version_pool", lambda: stored.withColumn("exported", F.lit(False)).unionByName(
        exported.withColumn("exported", F.lit(True))))
    order = F.struct("exported", F.col("run_id").isNull().alias("no_run"), "run_id", "id")
    held = pool.where("shop IS NOT NULL AND url IS NOT NULL").groupBy("shop", "url").agg(
        F.min(order).alias("held"), F.count("*").alias("versions"))
    rows = pool.join(held, ["shop", "url"], "left")
    return rows.select(
        "id", F.coalesce("held.id", "id").alias("held_id"),
        F.when(F.col("held").isNull(), F.col("run_id")).otherwise(F.col("held.run_id")).alias("run_id"),
        F.coalesce("versions", F.lit(1)).cast("bigint").alias("versions"))
