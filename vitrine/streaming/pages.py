"""Structured Streaming over arriving page fetches.

Fetches arrive late and repeated; nothing here uses a watermark, because a
late page must still count and a URL must be handled once for ever. The
unbounded state lives in the RocksDB state store, and every sink is keyed
by the micro-batch id, so a replayed batch rewrites its own output instead
of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.links import shops, unvisited_links
from ..operators.snapshots import failed_fetch, usable
from ..functions.urls import host
from ..schemas import TABLES
from ..sources.tables import Crawl

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def page_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Fetches arriving as Parquet files in ``folder`` as a stream.

    ``pattern`` matches names in ``folder``: of files, or of tables that are
    folders of files. A micro-batch takes all files that have arrived, or
    ``files_per_batch``.
    """
    reader = spark.readStream.schema(TABLES["crawled_pages"])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # in braces a plain name is a pattern too; Spark would take a path without one for a folder
    return reader.parquet(f"{folder.rstrip('/')}/{{{pattern}}}")


def _batch_write(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def ingest_pages(stream: DataFrame, out: str, checkpoint: str):
    """Store each fetch once, partitioned by its UTC fetch date; returns the running query."""
    use_rocksdb(stream.sparkSession)
    tz = stream.sparkSession.conf.get("spark.sql.session.timeZone")
    rows = stream.select(
        "page_id", "run_id", "url", "fetched_at", "http_status",
        F.to_date(F.to_utc_timestamp("fetched_at", tz)).alias("fetch_date"),
    ).dropDuplicates(["page_id"])
    return (rows.writeStream.format("parquet").outputMode("append")
            .partitionBy("fetch_date")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(out))


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(
        "page_id", "run_id", "url", "fetched_at", "http_status", "fetch_date")


def track_new_products(c: Crawl, stream: DataFrame, out: str, checkpoint: str):
    """Keep, per new product link, the earliest usable fetch seen so far.

    The links are computed once and checkpointed before the stream starts, so
    micro-batches join against a stored table. A streaming minimum in update
    mode holds one row of state per URL; each batch writes the rows it changed.
    """
    use_rocksdb(c.spark)
    links = unvisited_links(c).select("shop", "url")
    pages = stream.where(usable(stream)).select("url", "page_id", "fetched_at")
    best = pages.join(links, "url", "inner").groupBy("shop", "url").agg(
        F.min(F.struct("fetched_at", "page_id")).alias("s"))

    def sink(df: DataFrame, batch_id: int) -> None:
        _batch_write(df.select("shop", "url", "s.fetched_at", "s.page_id"), out, batch_id)

    return (best.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_new_products(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.schema("shop string, url string, fetched_at timestamp, page_id bigint, batch_id bigint") \
                .parquet(out)
    best = rows.groupBy("shop", "url").agg(F.min(F.struct("fetched_at", "page_id")).alias("s"))
    return best.select("shop", "url", "s.page_id")


def run_progress(c: Crawl, stream: DataFrame, out: str, checkpoint: str):
    """Running fetch and failure counts per run and shop, each fetch counted once."""
    use_rocksdb(c.spark)
    dom = shops(c).select("shop", F.lower("domain").alias("_host"))
    rows = (stream.where(F.col("run_id").isNotNull())
            .select("page_id", "run_id", "fetched_at", failed_fetch().alias("failed"),
                    host(F.col("url")).alias("_host"))
            .dropDuplicates(["page_id"]))
    counted = rows.join(dom, "_host", "left").groupBy("run_id", "shop").agg(
        F.count("*").alias("fetches"),
        F.sum(F.col("failed").cast("int")).alias("failures"),
        F.max("fetched_at").alias("last_at"))

    def sink(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(out)

    return (counted.writeStream.outputMode("complete").foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_progress(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.parquet(out)
    return rows.select("run_id", "shop", F.col("fetches").cast("bigint"),
                       F.col("failures").cast("bigint"), "last_at")
