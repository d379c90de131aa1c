"""What changes from run to run: prices, and products that their shop no longer lists.

Every run is followed on its own fetches, all runs in one pass
(:meth:`vitrine.sources.tables.Crawl.by_run`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.urls import on_host
from ..plans.broadcast import bounded
from ..sources.tables import Crawl
from .fields import PRICE_RULES, currency_tokens, product_prices, shop_containers
from .links import product_links, shop_domains, snapshots


def fetched_prices(c: Crawl) -> DataFrame:
    """``(shop, url, run_id, price, currency)`` of the first product on each page that a run fetched."""
    runs = c.by_run(c.pages.unionByName(c.late_pages))
    first = shop_containers(runs, rules=PRICE_RULES).where(F.col("root_ord") == 0)
    prices = product_prices(first, currency_tokens(runs)).select("shop", "url", "page_id", "price", "currency")
    return prices.join(snapshots(runs).select("page_id", "run_id"), "page_id").drop("page_id")


def stored_prices(stored: DataFrame) -> DataFrame:
    """``(shop, url, run_id, price, currency)`` of the stored copy with the smallest id."""
    rows = stored.select("shop", F.col("metaInformation.url").alias("url"), "run_id", "id",
                         F.col("data.price.price").alias("price"), F.col("data.price.currency").alias("currency"))
    one = rows.where("url IS NOT NULL AND run_id IS NOT NULL").groupBy("shop", "url", "run_id").agg(
        F.min_by(F.struct("price", "currency"), "id").alias("p"))
    return one.select("shop", "url", "run_id", "p.price", "p.currency")


def price_history(c: Crawl) -> DataFrame:
    """Price of every product URL in every run, with the last known price before it in the same currency.

    What a run stored goes before what its page says. An unknown price is 0:
    it has no price before it and is none for later runs.
    """
    keys = ["shop", "url", "run_id"]
    stored = stored_prices(c.stored)
    pages = fetched_prices(c).join(stored.select(keys), keys, "left_anti")
    known = stored.unionByName(pages).select(
        *keys, F.coalesce("price", F.lit(0.0)).alias("price"), F.coalesce("currency", F.lit("")).alias("currency"))
    before = (Window.partitionBy("shop", "url", "currency").orderBy("run_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    last = F.last(F.when(F.col("price") > 0, F.col("price")), ignorenulls=True).over(before)
    return known.withColumn("_last", last).select(
        *keys, "price", "currency", F.when(F.col("price") != 0, F.col("_last")).alias("previous_price"))


def delisted_products(c: Crawl) -> DataFrame:
    """Stored products missing from the links of their shop's last look.

    A shop's last look is the latest finished run that found any product link
    of it. Products stored by that run, or by one started later, are left out.
    ``last_run_id`` is the latest run that did list the URL.
    """
    runs = c.by_run()
    order = F.struct("started_at", "run_id")
    finished = bounded(c.runs.where(F.col("state") == "finished").select("run_id", order.alias("run")).distinct())
    links = product_links(runs).join(shop_domains(runs), "shop").where(on_host(F.col("url"), F.col("domain")))
    seen = c.stage("listed_in_runs", lambda: links.join(finished, "run_id").groupBy("shop", "url").agg(
        F.max("run").alias("last_listed")))
    looks = bounded(seen.groupBy("shop").agg(F.max("last_listed").alias("look")))
    started = bounded(c.runs.select("run_id", order.alias("stored_in")).distinct())
    products = c.stored.select("id", "shop", F.col("metaInformation.url").alias("url"), "run_id")
    rows = (products.where(F.col("url").isNotNull()).join(looks, "shop").join(started, "run_id", "left").drop("run_id")
            .join(seen, ["shop", "url"], "left"))
    earlier = F.col("stored_in").isNull() | (F.col("stored_in") < F.col("look"))
    gone = F.col("last_listed").isNull() | (F.col("last_listed") < F.col("look"))
    return rows.where(earlier & gone).select("id", "shop", "url", F.col("last_listed.run_id").alias("last_run_id"))
