"""The pages the fetcher still has to get before the current run is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.urls import on_host
from ..sources.tables import Crawl
from .links import listing_join, locales, shop_domains, unvisited_links
from .snapshots import usable

LEVELS = ("home", "listing", "product")


def needed_urls(c: Crawl) -> DataFrame:
    """``(shop, url, level)`` of every home page, listing and new product page on its shop's host.

    ``level`` is a position in :data:`LEVELS`; a URL needed at several levels has the first.
    """
    sources = (locales(c).select("shop", F.col("baseURL").alias("url")), listing_join(c), unvisited_links(c))
    rows = [df.select("shop", "url", F.lit(level).alias("level")) for level, df in enumerate(sources)]
    needed = rows[0].unionByName(rows[1]).unionByName(rows[2]).join(shop_domains(c), "shop")
    return needed.where(on_host(F.col("url"), F.col("domain"))).groupBy("shop", "url").agg(F.min("level").alias("level"))


def fetch_plan(c: Crawl) -> DataFrame:
    """Needed URLs without a whole page, and why: ``missing``, ``failed`` or ``truncated``.

    A page is whole when some fetch, by any run or monitor, succeeded and
    reaches the closing html tag. Fetches are reduced to two flags where they
    are read, so no page body is shuffled.
    """
    ok = usable(c.pages)
    fetched = c.pages.select("url", ok.alias("usable"), (ok & F.col("html").ilike("%</html>%")).alias("whole"))
    state = fetched.groupBy("url").agg(F.bool_or("usable").alias("usable"), F.bool_or("whole").alias("whole"))
    reason = (F.when(F.col("usable").isNull(), "missing").when(~F.col("usable"), "failed")
              .when(~F.col("whole"), "truncated"))
    names = F.array(*map(F.lit, LEVELS))
    plan = needed_urls(c).join(state, "url", "left")
    return plan.select("shop", "url", F.get(names, F.col("level")).alias("level"), reason.alias("reason")) \
               .where(F.col("reason").isNotNull())
