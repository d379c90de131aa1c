"""Watching shops for failures while their pages arrive.

The stream keeps one short row per fetch, told apart by state that survives
restarts. The alarms are derived from these rows in the order of fetching, so a
fetch that arrives late corrects them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.urls import host
from ..operators.alarms import shop_alarms
from ..operators.links import shops
from ..sources.tables import Crawl
from .pages import _batch_write, use_rocksdb

FETCHES = "shop string, page_id bigint, fetched_at timestamp, failed int, batch_id bigint"


def watch(c: Crawl, stream: DataFrame, out: str, checkpoint: str):
    """Keep whether each fetch of a shop's pages failed; returns the running query."""
    use_rocksdb(c.spark)
    c.spark.createDataFrame([], FETCHES).write.mode("append").partitionBy("batch_id").parquet(out)
    domains = shops(c).select("shop", F.lower("domain").alias("_host"))
    failed = (F.col("http_status") >= 500) | F.col("html").isNull()
    rows = stream.select("page_id", "fetched_at", failed.cast("int").alias("failed"), host(F.col("url")).alias("_host"))
    own = rows.join(domains, "_host").select("shop", "page_id", "fetched_at", "failed").dropDuplicates(["page_id"])
    return (own.writeStream.foreachBatch(lambda df, batch_id: _batch_write(df, out, batch_id))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_alarms(c: Crawl, out: str, latest: int = 20, most: int = 3) -> DataFrame:
    """The alarms over all fetches that have arrived; see :func:`vitrine.operators.alarms.shop_alarms`."""
    return shop_alarms(c.spark.read.schema(FETCHES).parquet(out).drop("batch_id"), latest, most)
