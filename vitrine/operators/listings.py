"""How long products stay on listing pages that are fetched again and again.

A listing fetched many times - a sale listing watched by a price monitor
outside the crawl runs, or the same category page in every run - shows
products arriving and leaving. Any usable fetch of a shop page that carries
product links of its shop's layout counts as a listing fetch.

Pages that cannot hold a product link (most of them: product pages) are
passed over by a substring test where they are read. The others are dealt out
by fetch before the parse, so a listing holding a large share of all fetches
keeps no task busy for longer than the others. The
aggregations are keyed by listing and product URL and count fetches with a
distinct aggregation, which Spark spreads by fetch id before combining;
exact copies of a fetch count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import nodes as N
from ..functions.urls import on_host, resolve, strip_fragment
from ..plans.broadcast import spread
from ..profiles import PROFILE_A, PROFILE_B
from ..sources.tables import Crawl
from .elements import AROUND, with_elements
from .links import product_anchor, with_shop
from .snapshots import usable


def listed_products(c: Crawl) -> DataFrame:
    """One row per product link in every usable fetch of a shop page.

    ``(shop, listing_url, page_id, fetched_at, url)``; layout B links are
    made absolute and lose their fragment, links to other hosts are dropped.
    """
    pages = c.pages
    fetches = pages.where(usable(pages) & F.col("url").isNotNull()).select(
        "page_id", "url", "fetched_at", "html")
    is_a = F.col("profile") == "A"
    html = F.col("html")
    may = F.when(is_a, PROFILE_A.product_link.may_match(html)).otherwise(
        PROFILE_B.product_link.may_match(html))
    parsed = with_elements(spread(with_shop(fetches, c).where(may), "page_id"), without=AROUND,
                           rules=(PROFILE_A.product_link, PROFILE_B.product_link))
    anchors = (F.when(is_a, F.filter("nodes", PROFILE_A.product_link.test))
               .when(F.col("profile") == "B", F.filter("nodes", product_anchor(PROFILE_B.product_link))))

    def url(anchor: Column) -> Column:
        href = N.attr(anchor, "href")
        return F.when(is_a, href).otherwise(strip_fragment(resolve(F.col("url"), href)))

    # Made absolute before they become rows: a filter on the rows' host would have it done twice.
    rows = parsed.select("shop", F.col("url").alias("listing_url"), "page_id", "fetched_at", "domain",
                         F.explode(F.transform(anchors, url)).alias("url"))
    return rows.where(on_host(F.col("url"), F.col("domain"))).drop("domain")


def listing_presence(c: Crawl) -> DataFrame:
    """Per listing and product: first and last fetch listing it, and in how many fetches.

    ``listing_fetches`` is the number of usable fetches of the listing, so
    ``fetches_listed / listing_fetches`` is the share of looks that found
    the product there.
    """
    rows = listed_products(c)
    listed = rows.groupBy("shop", "listing_url", "url").agg(
        F.min("fetched_at").alias("first_listed_at"),
        F.max("fetched_at").alias("last_listed_at"),
        F.countDistinct("page_id").alias("fetches_listed"),
    )
    pages = c.pages
    looks = (pages.where(usable(pages) & F.col("url").isNotNull())
             .groupBy(F.col("url").alias("listing_url"))
             .agg(F.countDistinct("page_id").alias("listing_fetches")))
    out = listed.join(looks, "listing_url", "inner")
    return out.select(
        "shop", "listing_url", "url", "first_listed_at", "last_listed_at",
        F.col("fetches_listed").cast("bigint").alias("fetches_listed"),
        F.col("listing_fetches").cast("bigint").alias("listing_fetches"),
    )
