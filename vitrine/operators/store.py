"""Jobs over the product store, its export and the visit ledger.

All are aggregations and joins on URL or key. Counts of distinct values are
taken after collapsing exact repeats in a partial aggregation, so skewed
keys are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize
from ..sources.exports import product_scan


def normalize_text(stored: DataFrame) -> DataFrame:
    return stored.select(
        "id",
        normalize(F.col("data.name")).alias("name"),
        normalize(F.col("data.color")).alias("color"),
        normalize(F.col("data.description")).alias("description"),
    )


def new_products_per_run(stored: DataFrame) -> DataFrame:
    g = stored.groupBy("run_id", "shop").agg(
        F.count("*").alias("products"),
        F.countDistinct(F.col("metaInformation.url")).alias("urls"),
        F.sum((F.col("data.price.price") == 0).cast("int")).alias("no_price"),
        F.sum((F.col("data.sizes").isNull() | (F.size("data.sizes") == 0)).cast("int")).alias("no_sizes"),
    )
    return g.select(
        "run_id", "shop", F.col("products").cast("bigint").alias("products"),
        F.col("urls").cast("bigint").alias("urls"),
        F.coalesce(F.col("no_price"), F.lit(0)).cast("bigint").alias("no_price"),
        F.coalesce(F.col("no_sizes"), F.lit(0)).cast("bigint").alias("no_sizes"),
        (F.col("products") - F.col("urls")).cast("bigint").alias("repeated"),
    )


def store_dedup(stored: DataFrame) -> DataFrame:
    """Products stored more than once: the copy to keep and the ids to drop.

    The kept copy is the smallest id among the rows of the earliest run.
    """
    g = stored.groupBy("shop", F.col("metaInformation.url").alias("url")).agg(
        F.min(F.struct("run_id", "id")).alias("keep"),
        F.count("*").alias("copies"),
        F.array_sort(F.collect_list("id")).alias("ids"),
    ).where(F.col("copies") >= 2)
    return g.select(
        "shop", "url", F.col("keep.id").alias("keep_id"), F.col("copies").cast("bigint").alias("copies"),
        F.filter("ids", lambda i: i != F.col("keep.id")).alias("drop_ids"),
    )


def ledger_compaction(visited: DataFrame) -> DataFrame:
    g = visited.groupBy("url").agg(
        F.min(F.struct("marked_at", "run_id")).alias("first"),
        F.countDistinct("run_id").alias("n_runs"),
    )
    return g.select("url", F.col("first.run_id").alias("first_run_id"),
                    F.col("first.marked_at").alias("first_marked_at"),
                    F.col("n_runs").cast("bigint").alias("n_runs"))


def ledger_store_gaps(visited: DataFrame, stored: DataFrame) -> DataFrame:
    """Ledger rows whose run stored nothing for the URL: products lost between writes."""
    marks = visited.select("url", "run_id").distinct()
    stored_pairs = stored.select(F.col("metaInformation.url").alias("url"), "run_id").distinct()
    gaps = marks.join(stored_pairs, ["url", "run_id"], "left_anti")
    stored_urls = stored_pairs.select("url").distinct().withColumn("elsewhere", F.lit(True))
    out = gaps.join(stored_urls, "url", "left")
    return out.select("url", "run_id", F.coalesce("elsewhere", F.lit(False)).alias("stored_elsewhere"))


def runs_to_replay(runs: DataFrame, pages: DataFrame, stored: DataFrame, visited: DataFrame) -> DataFrame:
    """Runs that did not finish, with what each already wrote."""
    open_runs = runs.where(F.col("state") != "finished").select("run_id", "state", "started_at")
    p = (pages.where(F.col("run_id").isNotNull()).select("run_id", "page_id")
         .groupBy("run_id").agg(F.countDistinct("page_id").alias("pages")))
    s = stored.groupBy("run_id").agg(F.count("*").alias("stored"))
    v = visited.groupBy("run_id").agg(F.countDistinct("url").alias("visited"))
    out = open_runs.join(p, "run_id", "left").join(s, "run_id", "left").join(v, "run_id", "left")
    return out.select("run_id", "state", "started_at",
                      *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k)
                        for k in ("pages", "stored", "visited")])


def stored_field_quality(stored: DataFrame) -> DataFrame:
    def n(cond):
        return F.sum(cond.cast("int")).cast("bigint")

    g = stored.groupBy("shop", F.col("metaInformation.localeLCID").alias("localeLCID")).agg(
        F.count("*").cast("bigint").alias("products"),
        n(F.coalesce(F.col("data.name"), F.lit("")) == "").alias("empty_name"),
        n(F.coalesce(F.col("data.price.price") == 0, F.lit(False))).alias("no_price"),
        n(F.coalesce(F.col("data.price.currency"), F.lit("")) == "").alias("no_currency"),
        n(F.col("data.sizes").isNull()).alias("no_sizes"),
        n(F.col("data.composition").isNull()).alias("no_composition"),
        n(F.col("data.images.stockImageUrls").isNull()
          | (F.size("data.images.stockImageUrls") == 0)).alias("no_images"),
    )
    return g


def category_price_stats(stored: DataFrame) -> DataFrame:
    priced = stored.where((F.col("data.price.price") > 0)
                          & (F.coalesce(F.col("data.price.currency"), F.lit("")) != ""))
    return priced.groupBy(
        "shop", F.col("data.category").alias("category"), F.col("data.price.currency").alias("currency"),
    ).agg(
        F.count("*").cast("bigint").alias("products"),
        F.min("data.price.price").alias("min_price"),
        F.max("data.price.price").alias("max_price"),
        F.avg("data.price.price").alias("avg_price"),
    )


def export_ids(exports: DataFrame) -> DataFrame:
    """``(id, export_lines)`` over export lines that decode.

    Decodable lines are counted inside the aggregation and the filter is on
    its result: a filter on the decoded columns would be pushed below the
    decode with the JSON parse inlined into every condition.
    """
    scan = product_scan(exports)
    g = scan.groupBy("id").agg(F.sum(F.col("ok").cast("int")).alias("export_lines"))
    keep = F.when(F.col("id").isNull(), F.lit(0)).otherwise(F.col("export_lines")) > 0
    return g.where(keep).select("id", F.col("export_lines").cast("bigint").alias("export_lines"))


def export_reconcile(exports: DataFrame, stored: DataFrame) -> DataFrame:
    """Ids missing from the export, exported but not stored, or exported more than once.

    One full outer join on ``id`` between the stored ids and the per-id
    counts of decodable export lines, so the export is decoded once.
    """
    exp = export_ids(exports)
    ids = stored.select("id").distinct().withColumn("stored", F.lit(True))
    j = ids.join(exp, "id", "full")
    lines = F.coalesce(F.col("export_lines"), F.lit(0))
    status = (F.when(F.col("stored").isNull(), F.lit("extra"))
              .when(lines == 0, F.lit("missing"))
              .when(lines >= 2, F.lit("repeated")))
    return j.select("id", status.alias("status"), lines.cast("bigint").alias("export_lines")) \
            .where(F.col("status").isNotNull())


# Reference SQL (DuckDB) over the input tables, used by the tests.

NEW_PRODUCTS_PER_RUN_SQL = """
SELECT run_id, shop, count(*) AS products,
       count(DISTINCT "metaInformation".url) AS urls,
       count(*) FILTER (WHERE data.price.price = 0) AS no_price,
       count(*) FILTER (WHERE data.sizes IS NULL OR len(data.sizes) = 0) AS no_sizes,
       count(*) - count(DISTINCT "metaInformation".url) AS repeated
FROM stored_products GROUP BY run_id, shop
"""

STORE_DEDUP_SQL = """
WITH g AS (
  SELECT shop, "metaInformation".url AS url, id, run_id,
         row_number() OVER (PARTITION BY shop, "metaInformation".url ORDER BY run_id, id) AS rk,
         count(*) OVER (PARTITION BY shop, "metaInformation".url) AS copies
  FROM stored_products
)
SELECT k.shop, k.url, k.id AS keep_id, k.copies,
       (SELECT list(o.id ORDER BY o.id) FROM g o
        WHERE o.shop = k.shop AND o.url = k.url AND o.rk > 1) AS drop_ids
FROM g k WHERE k.rk = 1 AND k.copies >= 2
"""

LEDGER_COMPACTION_SQL = """
SELECT url,
       arg_min(run_id, (marked_at, run_id)) AS first_run_id,
       min(marked_at) AS first_marked_at,
       count(DISTINCT run_id) AS n_runs
FROM visited_urls GROUP BY url
"""

LEDGER_STORE_GAPS_SQL = """
SELECT DISTINCT v.url, v.run_id,
       EXISTS (SELECT 1 FROM stored_products s WHERE s."metaInformation".url = v.url) AS stored_elsewhere
FROM visited_urls v
WHERE NOT EXISTS (SELECT 1 FROM stored_products s
                  WHERE s."metaInformation".url = v.url AND s.run_id = v.run_id)
"""

RUNS_TO_REPLAY_SQL = """
SELECT r.run_id, r.state, r.started_at,
       (SELECT count(DISTINCT page_id) FROM crawled_pages p WHERE p.run_id = r.run_id) AS pages,
       (SELECT count(*) FROM stored_products s WHERE s.run_id = r.run_id) AS stored,
       (SELECT count(DISTINCT url) FROM visited_urls v WHERE v.run_id = r.run_id) AS visited
FROM crawl_runs r WHERE r.state <> 'finished'
"""

STORED_FIELD_QUALITY_SQL = """
SELECT shop, "metaInformation"."localeLCID" AS "localeLCID", count(*) AS products,
       count(*) FILTER (WHERE coalesce(data.name, '') = '') AS empty_name,
       count(*) FILTER (WHERE data.price.price = 0) AS no_price,
       count(*) FILTER (WHERE coalesce(data.price.currency, '') = '') AS no_currency,
       count(*) FILTER (WHERE data.sizes IS NULL) AS no_sizes,
       count(*) FILTER (WHERE data.composition IS NULL) AS no_composition,
       count(*) FILTER (WHERE data.images."stockImageUrls" IS NULL
                        OR len(data.images."stockImageUrls") = 0) AS no_images
FROM stored_products GROUP BY ALL
"""

CATEGORY_PRICE_STATS_SQL = """
SELECT shop, data.category AS category, data.price.currency AS currency,
       count(*) AS products, min(data.price.price) AS min_price,
       max(data.price.price) AS max_price, avg(data.price.price) AS avg_price
FROM stored_products
WHERE data.price.price > 0 AND coalesce(data.price.currency, '') <> ''
GROUP BY ALL
"""
