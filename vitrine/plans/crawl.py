"""One crawl run end to end, and its replay.

``run_crawl`` reads the settings, joins fetched pages level by level,
extracts the new products of every shop, stores them, publishes their keys
and marks their URLs, in that order. Links that earlier runs marked in the
store's ledger are skipped, so runs on one store add up. Each write replaces
what the store holds of the run, and the run's own ledger rows don't count as
visited, so running it again under the same run id - after a failure between
any two writes - ends in the same store, outbox and ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.catalog import as_records, new_products
from ..operators.links import unvisited_links
from ..sinks.store import open_ledger, publish, read_ledger, read_outbox, read_products, store_paths
from ..sources.settings import topic
from ..sources.tables import Crawl


def run_crawl(c: Crawl, store_dir: str) -> dict[str, str]:
    run_id = c.current_run.first()["run_id"]
    earlier = open_ledger(c.spark, store_paths(store_dir)["ledger"]).where(F.col("run_id") != run_id)
    links = unvisited_links(c).join(earlier.select("url"), "url", "left_anti")
    records = as_records(new_products(c, links))
    return publish(c.spark, records, store_dir, topic(c.settings).scalar(), run_id)


def run_products(c: Crawl, store_dir: str) -> DataFrame:
    """Products of the current run as stored, in flat columns."""
    paths = store_paths(store_dir)
    run = c.current_run.select("run_id").scalar()
    stored = read_products(c.spark, paths["products"]).where(F.col("run_id") == run)
    return stored.select(
        "id", "run_id", "shop", F.col("metaInformation.url").alias("url"),
        F.col("metaInformation.localeLCID").alias("localeLCID"),
        F.col("metaInformation.insertDate").alias("insert_date"),
        F.col("data.name").alias("name"), F.col("data.color").alias("color"),
        F.col("data.article").alias("article"), F.col("data.sex").alias("sex"),
        F.col("data.category").alias("category"),
        F.col("data.price.price").alias("price"), F.col("data.price.currency").alias("currency"),
    )


def catalog_run(c: Crawl, store_dir: str) -> DataFrame:
    run_crawl(c, store_dir)
    return run_products(c, store_dir)


def store_state(c: Crawl, store_dir: str) -> DataFrame:
    """Rows and distinct keys per table for the current run: what a replay must leave unchanged."""
    paths = store_paths(store_dir)
    run = c.current_run.select("run_id").scalar()
    p = read_products(c.spark, paths["products"]).where(F.col("run_id") == run)
    o = read_outbox(c.spark, paths["outbox"]).where(F.col("run_id") == run)
    led = read_ledger(c.spark, paths["ledger"]).where(F.col("run_id") == run)
    parts = [
        p.agg(F.lit("products").alias("table"), F.count("*").alias("rows"),
              F.countDistinct("id").alias("keys")),
        o.agg(F.lit("outbox").alias("table"), F.count("*").alias("rows"),
              F.countDistinct("value").alias("keys")),
        led.agg(F.lit("ledger").alias("table"), F.count("*").alias("rows"),
                F.countDistinct("url").alias("keys")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("table", run.alias("run_id"), F.col("rows").cast("bigint"), F.col("keys").cast("bigint"))


def replay_run(c: Crawl, store_dir: str) -> DataFrame:
    """Re-run the current run into a store that may hold a partial earlier attempt."""
    run_crawl(c, store_dir)
    return store_state(c, store_dir)
