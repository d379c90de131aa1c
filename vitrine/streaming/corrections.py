"""Publishing products from a stream, corrected when an earlier fetch of a page arrives late.

A URL's page is its earliest usable fetch of all that have arrived. A
micro-batch that brings an earlier one adds the URL's new page and that page's
products, then the keys not sent before, then the URLs not marked before;
nothing written before is changed. Readers take each URL's current page and
what belongs to the products of it, which revises, adds and withdraws products
in one step. So the result is the same however the fetches arrive. Every write
replaces its own batch's partition, so a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.catalog import as_records, containers_for, product_id, products_from
from ..operators.links import unvisited_links
from ..operators.snapshots import usable
from ..schemas import PRODUCT
from ..sinks.store import store_paths
from ..sources.settings import topic
from ..sources.tables import Crawl
from .pages import _batch_write

CHOSEN = "url string, fetched_at timestamp, page_id bigint, batch_id bigint"
PRODUCTS = PRODUCT + ", url string, root_ord int, page_id bigint, batch_id bigint"
OUTBOX = "topic string, value string, run_id bigint, batch_id bigint"
LEDGER = "url string, run_id bigint, batch_id bigint"


def _paths(store_dir: str) -> dict[str, str]:
    return store_paths(store_dir) | {"pages": f"{store_dir}/pages"}


def _create(spark: SparkSession, path: str, schema: str) -> None:
    spark.createDataFrame([], schema).write.mode("append").partitionBy("batch_id").parquet(path)


def chosen_pages(spark: SparkSession, store_dir: str, until: int | None = None) -> DataFrame:
    """``(url, page_id)``: each URL's page after batch ``until``, or after all batches."""
    rows = spark.read.schema(CHOSEN).parquet(_paths(store_dir)["pages"])
    if until is not None:
        rows = rows.where(F.col("batch_id") <= until)
    return rows.groupBy("url").agg(F.min(F.struct("fetched_at", "page_id")).alias("s")).select("url", "s.page_id")


def last_batch(spark: SparkSession, store_dir: str) -> int:
    """The latest batch that chose a page, -1 where none did."""
    latest = spark.read.schema(CHOSEN).parquet(_paths(store_dir)["pages"]).agg(F.max("batch_id")).first()[0]
    return -1 if latest is None else latest


def published_products(spark: SparkSession, store_dir: str) -> DataFrame:
    """The store: products of every URL's current page."""
    rows = spark.read.schema(PRODUCTS).parquet(_paths(store_dir)["products"])
    return rows.join(chosen_pages(spark, store_dir), ["url", "page_id"], "left_semi")


def published_keys(spark: SparkSession, store_dir: str) -> DataFrame:
    """The outbox: one message per product that the store holds."""
    rows = spark.read.schema(OUTBOX).parquet(_paths(store_dir)["outbox"])
    held = published_products(spark, store_dir).select(F.col("id").alias("value"))
    return rows.join(held, "value", "left_semi").select("topic", "value", "run_id")


def published_messages(spark: SparkSession, store_dir: str) -> DataFrame:
    """``(url, root_ord, topic, value)``: the message of every product that the store holds."""
    keys = published_keys(spark, store_dir).select("topic", "value")
    return published_products(spark, store_dir).select("url", "root_ord", F.col("id").alias("value")).join(keys, "value").select(
        "url", "root_ord", "topic", "value")


def published_urls(spark: SparkSession, store_dir: str) -> DataFrame:
    """The ledger: one row per URL that the store holds a product of."""
    rows = spark.read.schema(LEDGER).parquet(_paths(store_dir)["ledger"])
    return rows.join(published_products(spark, store_dir).select("url"), "url", "left_semi").select("url", "run_id")


def publish_corrected(c: Crawl, stream: DataFrame, store_dir: str, checkpoint: str):
    """Publish the products of new links from ``stream``; returns the running query."""
    spark = c.spark
    paths = _paths(store_dir)
    for name, schema in (("pages", CHOSEN), ("products", PRODUCTS), ("outbox", OUTBOX), ("ledger", LEDGER)):
        _create(spark, paths[name], schema)
    links = unvisited_links(c)
    key_topic = topic(c.settings).scalar()
    fetches = stream.where(usable(stream)).select("url", "page_id", "fetched_at", "html")

    def sink(df: DataFrame, batch_id: int) -> None:
        def earlier(name: str, schema: str) -> DataFrame:
            return spark.read.schema(schema).parquet(paths[name]).where(F.col("batch_id") < batch_id)

        narrow = df.groupBy("url").agg(F.min(F.struct("fetched_at", "page_id")).alias("new"))
        known = earlier("pages", CHOSEN).groupBy("url").agg(F.min(F.struct("fetched_at", "page_id")).alias("old"))
        better = F.col("old").isNull() | (F.col("new") < F.col("old"))
        _batch_write(narrow.join(known, "url", "left").where(better).select("url", "new.fetched_at", "new.page_id"),
                     paths["pages"], batch_id)
        fresh = spark.read.schema(CHOSEN).parquet(paths["pages"]).where(F.col("batch_id") == batch_id)
        bodies = df.select("page_id", "html").join(fresh.select("url", "page_id"), "page_id").dropDuplicates(["page_id"])
        found = links.join(fresh.select("url", "page_id"), "url")
        flat = products_from(c, containers_for(c, found, bodies))
        kept = as_records(flat, "url", "root_ord", "page_id")
        _batch_write(kept, paths["products"], batch_id)
        stored = spark.read.schema(PRODUCTS).parquet(paths["products"]).where(F.col("batch_id") == batch_id)
        sent = earlier("outbox", OUTBOX).select("value")
        keys = stored.select(key_topic.alias("topic"), F.col("id").alias("value"), "run_id").join(sent, "value", "left_anti")
        _batch_write(keys, paths["outbox"], batch_id)
        marked = earlier("ledger", LEDGER).select("url")
        _batch_write(stored.select("url", "run_id").distinct().join(marked, "url", "left_anti"), paths["ledger"], batch_id)

    return (fetches.join(links.select("url"), "url", "left_semi").writeStream.foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def corrections(spark: SparkSession, store_dir: str, since: int) -> DataFrame:
    """What became of every product since batch ``since``: kept, revised, added or withdrawn."""
    rows = spark.read.schema(PRODUCTS).parquet(_paths(store_dir)["products"]).select("shop", "url", "root_ord", "page_id")
    before = chosen_pages(spark, store_dir, since).withColumnRenamed("page_id", "old_page_id")
    pages = chosen_pages(spark, store_dir).join(before, "url", "left")
    both = rows.join(pages.withColumnRenamed("page_id", "new_page_id"), "url")
    is_new, is_old = (F.coalesce(F.col("page_id") == F.col(k), F.lit(False)) for k in ("new_page_id", "old_page_id"))
    per = both.where(is_new | is_old).groupBy("shop", "url", "root_ord", "old_page_id", "new_page_id").agg(
        F.bool_or(is_old).alias("was"), F.bool_or(is_new).alias("held"))
    status = (F.when(~F.col("was"), "added").when(~F.col("held"), "withdrawn")
              .when(F.col("old_page_id") == F.col("new_page_id"), "kept").otherwise("revised"))
    return per.select("shop", "url", "root_ord", product_id(F.col("shop"), F.col("url"), F.col("root_ord")).alias("value"),
                      status.alias("status"), "old_page_id", F.col("new_page_id").alias("page_id"))
