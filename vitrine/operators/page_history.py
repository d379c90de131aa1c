"""Every state that a product page has shown, and for how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import Crawl
from .fields import containers, currency_tokens, may_hold_product, parsed_pages, product_fields
from .links import with_shop
from .snapshots import with_bodies

FIELDS = ("name", "color", "article", "sizes", "price", "currency")


def telling_fetches(c: Crawl) -> DataFrame:
    """``shop, url, fetched_at, page_id``: fetches of shop pages that got a whole page or learned that there is none.

    Of several fetches at one time, that with the smallest page_id counts.
    """
    told = (F.col("http_status") == 404) | ((F.col("http_status") == 200) & F.col("html").ilike("%</html>%"))
    return with_shop(c.pages.where(told).select("url", "fetched_at", "page_id"), c).groupBy("shop", "url", "fetched_at").agg(
        F.min("page_id").alias("page_id"))


def catalog_history(c: Crawl) -> DataFrame:
    """One row per URL and unbroken series of its fetches in which the product on it looked the same.

    ``present`` is false while the page held no product; a URL that never held
    one is left out before its fetches are put in order, so a much-fetched
    listing costs nothing there. The history covers ``crawled_pages`` and
    ``late_pages`` and is written as a table.
    """
    every = c.replacing(crawled_pages=c.pages.unionByName(c.late_pages))
    fetches = every.stage("telling_fetches", lambda: telling_fetches(every))
    pages = with_shop(every.pages.where(F.col("html").ilike("%</html>%")), every).where(may_hold_product())
    bodies = with_bodies(fetches.select("url", "page_id"), pages, "shop", "profile", "domain")
    first = containers(parsed_pages(bodies)).where(F.col("root_ord") == 0)
    shown = every.stage("shown_products", lambda: product_fields(first, currency_tokens(every)).select("url", "page_id", *FIELDS))

    rows = fetches.join(shown.select("url").distinct(), "url", "left_semi").join(
        shown.select("page_id", F.struct(*FIELDS).alias("product")), "page_id", "left")
    in_order = Window.partitionBy("url").orderBy("fetched_at")
    changed = F.lag("page_id").over(in_order).isNull() | ~F.col("product").eqNullSafe(F.lag("product").over(in_order))
    series = rows.withColumn("series", F.sum(changed.cast("int")).over(in_order)).groupBy("shop", "url", "series").agg(
        F.min("fetched_at").alias("valid_from"), F.first("product").alias("product"), F.count("*").cast("bigint").alias("fetches"))
    until = F.lead("valid_from").over(Window.partitionBy("url").orderBy("valid_from"))
    return every.stage("catalog_history", lambda: series.select(
        "shop", "url", "valid_from", until.alias("valid_to"), F.col("product").isNotNull().alias("present"),
        *[F.col("product")[name].alias(name) for name in FIELDS], "fetches"))
