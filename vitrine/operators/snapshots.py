"""One usable page per URL, and the fetch history around it.

A URL's snapshot is its fetch with status 200 and a body, earliest
``fetched_at`` first and smallest ``page_id`` on ties. All joins from links
to pages go through snapshots, so every later step sees one page per URL.

Fetch tables repeat rows exactly, and one monitored URL can hold a large
share of all rows. Snapshots are chosen from narrow columns, aggregated by
URL with map-side partial aggregation, so a hot URL is combined before the
shuffle; page bodies are then fetched by ``page_id`` for the chosen rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.urls import host
from ..plans.broadcast import DIMENSION_ROWS, bounded, fits, sifted, spread


def usable(pages: DataFrame) -> Column:
    return (F.col("http_status") == 200) & F.col("html").isNotNull()


def failed_fetch() -> Column:
    return (F.col("http_status") != 200) | F.col("html").isNull()


def snapshot_keys(pages: DataFrame, *scope: str) -> DataFrame:
    """``(url, page_id, run_id, fetched_at)`` of every URL's snapshot, without bodies.

    ``scope`` names columns within whose values a URL has a snapshot of its own.
    """
    rows = pages.where(usable(pages) & F.col("url").isNotNull())
    best = rows.groupBy("url", *scope).agg(F.min(F.struct("fetched_at", "page_id", "run_id")).alias("s"))
    return best.select("url", "s.page_id", "s.run_id", "s.fetched_at")


def with_bodies(snapshots: DataFrame, pages: DataFrame, *more: str, max_rows: int = DIMENSION_ROWS) -> DataFrame:
    """``snapshots`` (one row per ``page_id``) with the ``html`` of that fetch.

    Bodies are fetched by ``page_id``: it spreads a URL that holds a large
    share of all fetches, where a join or aggregation by URL would send all
    its bodies to one task. Up to ``max_rows`` snapshots are broadcast, so no
    body moves for the join; with more, most bodies of other fetches are
    dropped where they are read. ``pages`` may be restricted already; ``more``
    names further columns to take from it. Exact copies of a fetch collapse
    after the join.
    """
    bodies = pages.where(usable(pages)).select("page_id", "html", *more)
    if fits(snapshots, max_rows):
        joined = spread(bodies.join(F.broadcast(snapshots), "page_id"), "page_id")
    else:
        joined = snapshots.join(spread(sifted(bodies, snapshots, "page_id"), "page_id"), "page_id")
    return joined.dropDuplicates(["page_id"])


def _per_fetch(pages: DataFrame) -> DataFrame:
    """One row per ``(url, page_id)``: exact copies of a fetch collapse."""
    return pages.where(F.col("url").isNotNull()).groupBy("url", "page_id").agg(
        F.first("run_id", ignorenulls=True).alias("run_id"),
        F.max(failed_fetch().cast("int")).alias("failed"),
        F.min("fetched_at").alias("fetched_at"),
        F.max(F.struct("fetched_at", "http_status")).alias("last"),
        F.max((usable(pages) & F.col("html").ilike("%</html>%")).cast("int")).alias("complete"),
    )


def page_snapshots(pages: DataFrame) -> DataFrame:
    keys = snapshot_keys(pages)
    counts = _per_fetch(pages).groupBy("url").agg(
        F.count("*").alias("fetches"), F.sum("failed").alias("failed"))
    return keys.join(counts, "url", "inner").select(
        "url", "page_id", "run_id", "fetched_at",
        F.col("fetches").cast("bigint").alias("fetches"),
        F.col("failed").cast("bigint").alias("failed"))


def refetch_list(pages: DataFrame) -> DataFrame:
    """URLs with no usable fetch ('failed') or whose snapshot lacks ``</html>`` ('truncated')."""
    good = pages.where(usable(pages) & F.col("url").isNotNull()).groupBy("url").agg(
        F.min(F.struct("fetched_at", "page_id",
                       F.col("html").ilike("%</html>%").alias("complete"))).alias("s"))
    per_url = _per_fetch(pages).groupBy("url").agg(
        F.count("*").alias("fetches"),
        F.max(F.struct(F.col("last.fetched_at"), "page_id", F.col("last.http_status"))).alias("last"))
    joined = per_url.join(good, "url", "left")
    reason = (F.when(F.col("s").isNull(), F.lit("failed"))
              .when(~F.col("s.complete"), F.lit("truncated")))
    return joined.select(
        "url", reason.alias("reason"),
        F.col("last.http_status").alias("last_status"),
        F.col("fetches").cast("bigint").alias("fetches"),
    ).where(F.col("reason").isNotNull())


def page_fetch_stats(pages: DataFrame) -> DataFrame:
    per = _per_fetch(pages)
    return per.groupBy("url").agg(
        F.count("*").cast("bigint").alias("fetches"),
        F.countDistinct("run_id").cast("bigint").alias("runs"),
        F.sum(F.col("run_id").isNull().cast("int")).cast("bigint").alias("outside_runs"),
        F.sum("failed").cast("bigint").alias("failures"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )


def late_fetches(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Fetches that arrived after their run had finished."""
    done = bounded(runs.where(F.col("finished_at").isNotNull()).select("run_id", "finished_at"))
    late = (pages.select("page_id", "run_id", "url", "fetched_at")
            .where(F.col("run_id").isNotNull())
            .join(done, "run_id", "inner")
            .where(F.col("fetched_at") > F.col("finished_at")))
    one = late.groupBy("page_id").agg(F.min(F.struct("run_id", "url", "fetched_at", "finished_at")).alias("r"))
    return one.select(
        "page_id", "r.run_id", "r.url", "r.fetched_at",
        ((F.unix_micros("r.fetched_at") - F.unix_micros("r.finished_at")) / F.lit(1e6)).alias("late_seconds"),
    )


def run_durations(pages: DataFrame, shops: DataFrame) -> DataFrame:
    """Elapsed seconds per run and shop, and per run over all its shops.

    ``shops`` holds ``(shop, domain)`` from one settings document and is
    broadcast once its size is checked; a fetch belongs to the shop whose domain is its URL's host.
    """
    rows = pages.where(F.col("run_id").isNotNull()).select(
        "run_id", "page_id", "fetched_at", host(F.col("url")).alias("host"))
    dom = bounded(shops.select("shop", F.lower("domain").alias("host")))
    kept = rows.join(dom, "host", "inner")
    agg = kept.rollup("run_id", "shop").agg(
        F.min("fetched_at").alias("t0"), F.max("fetched_at").alias("t1"),
        F.countDistinct("page_id").alias("fetches"), F.grouping_id().alias("g"))
    return agg.where(F.col("g") < 3).select(
        "run_id", "shop",
        ((F.unix_micros("t1") - F.unix_micros("t0")) / F.lit(1e6)).alias("seconds"),
        F.col("fetches").cast("bigint").alias("fetches"),
    )


# Reference SQL (DuckDB) over the input tables, used by the tests.

PAGE_SNAPSHOTS_SQL = """
WITH ok AS (
  SELECT url, page_id, run_id, fetched_at,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS rk
  FROM crawled_pages WHERE http_status = 200 AND html IS NOT NULL AND url IS NOT NULL
), per AS (
  SELECT url, count(DISTINCT page_id) AS fetches,
         count(DISTINCT CASE WHEN http_status <> 200 OR html IS NULL THEN page_id END) AS failed
  FROM crawled_pages WHERE url IS NOT NULL GROUP BY url
)
SELECT ok.url, ok.page_id, ok.run_id, ok.fetched_at, per.fetches, per.failed
FROM ok JOIN per USING (url) WHERE ok.rk = 1
"""

REFETCH_LIST_SQL = """
WITH snap AS (
  SELECT url, html,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS rk
  FROM crawled_pages WHERE http_status = 200 AND html IS NOT NULL AND url IS NOT NULL
), last AS (
  SELECT url, http_status AS last_status,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rk
  FROM crawled_pages WHERE url IS NOT NULL
), per AS (
  SELECT url, count(DISTINCT page_id) AS fetches FROM crawled_pages WHERE url IS NOT NULL GROUP BY url
)
SELECT per.url,
       CASE WHEN snap.url IS NULL THEN 'failed' ELSE 'truncated' END AS reason,
       last.last_status, per.fetches
FROM per
JOIN last ON last.url = per.url AND last.rk = 1
LEFT JOIN snap ON snap.url = per.url AND snap.rk = 1
WHERE snap.url IS NULL OR NOT contains(lower(snap.html), '</html>')
"""

PAGE_FETCH_STATS_SQL = """
SELECT url,
       count(DISTINCT page_id) AS fetches,
       count(DISTINCT run_id) AS runs,
       count(DISTINCT CASE WHEN run_id IS NULL THEN page_id END) AS outside_runs,
       count(DISTINCT CASE WHEN http_status <> 200 OR html IS NULL THEN page_id END) AS failures,
       min(fetched_at) AS first_at,
       max(fetched_at) AS last_at
FROM crawled_pages WHERE url IS NOT NULL GROUP BY url
"""

LATE_FETCHES_SQL = """
SELECT DISTINCT p.page_id, p.run_id, p.url, p.fetched_at,
       (epoch_us(p.fetched_at) - epoch_us(r.finished_at)) / 1e6 AS late_seconds
FROM crawled_pages p JOIN crawl_runs r ON p.run_id = r.run_id
WHERE r.finished_at IS NOT NULL AND p.fetched_at > r.finished_at
"""

RUN_DURATIONS_SQL = """
WITH latest AS (
  SELECT body FROM shop_settings ORDER BY saved_at DESC, setting_id DESC LIMIT 1
), shops AS (
  SELECT k AS shop,
         lower(json_extract_string(latest.body, '$.scraperConfig.shops."' || k || '".domain')) AS host
  FROM latest, unnest(json_keys(latest.body, '$.scraperConfig.shops')) AS t(k)
), rows AS (
  SELECT p.run_id, p.page_id, p.fetched_at,
         lower(regexp_replace(regexp_replace(
           regexp_extract(p.url, '^[Hh][Tt][Tt][Pp][Ss]?://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) AS host
  FROM crawled_pages p WHERE p.run_id IS NOT NULL
)
SELECT r.run_id, s.shop,
       (epoch_us(max(r.fetched_at)) - epoch_us(min(r.fetched_at))) / 1e6 AS seconds,
       count(DISTINCT r.page_id) AS fetches
FROM rows r JOIN shops s ON r.host = s.host
GROUP BY GROUPING SETS ((r.run_id, s.shop), (r.run_id))
"""
