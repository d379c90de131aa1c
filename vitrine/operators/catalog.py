"""New products of a run: provenance, keys, nested records and the catalogue views.

A run's new products are the containers of the product pages reached
through the menus and listings and not visited by earlier runs. Fields,
provenance and keys are all computed in the projection after the one parse
of those pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.broadcast import bounded
from ..schemas import COMPOSITION
from ..sources.tables import Crawl
from .fields import containers, currency_tokens, may_hold_product, parsed_pages, product_fields
from .links import (first_seen_links, locales, page_shops, product_page_join, shop_pages, unvisited_links,
                    with_shop)
from .snapshots import with_bodies

ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def product_id(shop: Column, url: Column, root_ord: Column) -> Column:
    """24 lower-case hex digits derived from ``(shop, url, root_ord)``.

    Deterministic, so a retried task or a replayed run produces the same
    keys, independent of partitioning.
    """
    key = F.concat_ws("\n", shop, url, root_ord.cast("string"))
    return F.substring(F.sha2(key, 256), 1, 24)


def start_text(spark: SparkSession) -> Column:
    """``started_at`` as RFC 3339 text in UTC, without fractions of a second."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.date_format(F.to_utc_timestamp("started_at", tz), ISO_UTC)


def with_run(rows: DataFrame, c: Crawl) -> DataFrame:
    """Add ``run_id`` and ``insert_date``, the start of that run: the current run, or each row's own."""
    started = start_text(c.spark).alias("insert_date")
    if c.scope:
        return rows.join(bounded(c.runs.select("run_id", started).distinct()), "run_id")
    run = c.current_run.select("run_id", started)
    return (rows.withColumn("run_id", run.select("run_id").scalar())
                .withColumn("insert_date", run.select("insert_date").scalar()))


def containers_for(c: Crawl, found: DataFrame, snaps: DataFrame) -> DataFrame:
    """Containers of the pages in ``snaps`` (url, page_id, html) joined to the found links."""
    roots = containers(parsed_pages(with_shop(snaps.select("url", "page_id", "html"), c)))
    return found.join(roots.drop("shop", "domain"), ["url", "page_id"], "inner")


def new_containers(c: Crawl, links: DataFrame | None = None, profile: str | None = None) -> DataFrame:
    """Containers of the product pages found for the run's new links, with link context.

    ``profile`` restricts them to the shops of one layout before pages are parsed.
    """
    found = product_page_join(c, links).where("found")
    if profile is not None:
        found = found.join(page_shops(c).where(F.col("profile") == profile).select("shop"), "shop", "left_semi")
    pages = shop_pages(c, profile).where(may_hold_product())
    return containers_for(c, found, with_bodies(found.select("url", "page_id").distinct(), pages))


def provenance_of(rows: DataFrame, c: Crawl) -> DataFrame:
    loc = locales(c).select("shop", "locale_ord", "domain", "localeLCID", "alpha3Code", "baseURL")
    return with_run(rows.join(loc, ["shop", "locale_ord"], "inner"), c)


def provenance(c: Crawl) -> DataFrame:
    p = provenance_of(new_containers(c), c)
    return p.select("url", "root_ord", F.col("shop").alias("shop_name"), "domain", "localeLCID",
                    "alpha3Code", "baseURL", "insert_date")


def product_ids(c: Crawl) -> DataFrame:
    rows = new_containers(c)
    return rows.select("shop", "url", "root_ord",
                       product_id(F.col("shop"), F.col("url"), F.col("root_ord")).alias("id"))


def products_from(c: Crawl, rows: DataFrame) -> DataFrame:
    """Flat product rows (fields, provenance, key, run) for container rows with link context."""
    f = product_fields(provenance_of(rows, c), currency_tokens(c))
    return f.withColumn("id", product_id(F.col("shop"), F.col("url"), F.col("root_ord")))


def new_products(c: Crawl, links: DataFrame | None = None, profile: str | None = None) -> DataFrame:
    """Flat field rows of the run's new products, of both layouts or of one."""
    return products_from(c, new_containers(c, links, profile))


def as_records(f: DataFrame, *more: str) -> DataFrame:
    """Flat product rows to the nested store schema, with partition columns and ``more`` of their columns."""
    meta = F.struct(
        F.col("domain").alias("domain"), F.col("localeLCID").alias("localeLCID"),
        F.col("alpha3Code").alias("alpha3Code"), F.col("shop").alias("shopName"),
        F.col("baseURL").alias("baseURL"), F.col("url").alias("url"),
        F.col("insert_date").alias("insertDate"))
    data = F.struct(
        F.col("name").alias("name"), F.col("color").alias("color"), F.col("sizes").alias("sizes"),
        F.col("description").alias("description"), F.col("article").alias("article"),
        F.col("sex").alias("sex"), F.col("category").alias("category"),
        F.col("composition").cast(COMPOSITION).alias("composition"),
        F.struct(F.col("price").alias("price"), F.col("currency").alias("currency")).alias("price"),
        F.struct(F.lit("").alias("noBackgroundImageUrl"),
                 F.col("stock_image_urls").alias("stockImageUrls")).alias("images"))
    return f.select("id", meta.alias("metaInformation"), data.alias("data"),
                    F.col("run_id").cast("bigint").alias("run_id"), "shop", *more)


def product_records(c: Crawl) -> DataFrame:
    return as_records(new_products(c))


FLAT = ("id", "run_id", "shop", "url", "root_ord", "locale_ord", "domain", "localeLCID",
        "alpha3Code", "baseURL", "insert_date", "name", "color", "article", "description",
        "sex", "category", "price", "currency", "sizes", "stock_image_urls")


def flat(f: DataFrame) -> DataFrame:
    return f.select(*FLAT, F.to_json("composition").alias("composition"))


def catalog(c: Crawl, profile: str | None = None) -> DataFrame:
    return flat(new_products(c, profile=profile))


def catalog_union(c: Crawl) -> DataFrame:
    return new_products(c).select("shop", "url", "root_ord", "name", "price", "currency")


def crawl_coverage(c: Crawl) -> DataFrame:
    """Per locale: listed, visited, fetched, missing and container-less product links."""
    seen = first_seen_links(c)
    fresh = unvisited_links(c, seen)
    ppj = product_page_join(c, fresh)
    found = ppj.where("found")
    snaps = with_shop(with_bodies(found.select("url", "page_id").distinct(), c.pages), c)
    roots = containers(parsed_pages(snaps)).groupBy("url", "page_id").agg(F.count("*").alias("n"))
    listed = seen.groupBy("shop", "locale_ord").agg(F.count("*").alias("listed"))
    kept = fresh.groupBy("shop", "locale_ord").agg(F.count("*").alias("kept"))
    per = ppj.join(roots, ["url", "page_id"], "left").groupBy("shop", "locale_ord").agg(
        F.sum(F.col("found").cast("int")).alias("fetched"),
        F.sum((~F.col("found")).cast("int")).alias("missing"),
        F.sum((F.col("found") & F.col("n").isNull()).cast("int")).alias("no_container"),
        F.sum(F.coalesce(F.col("n"), F.lit(0))).alias("containers"))
    loc = locales(c).select("shop", "locale_ord")
    out = loc.join(listed, ["shop", "locale_ord"], "left").join(kept, ["shop", "locale_ord"], "left") \
             .join(per, ["shop", "locale_ord"], "left")

    def z(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    return out.select("shop", "locale_ord", z("listed").alias("listed"),
                      (z("listed") - z("kept")).alias("visited"),
                      z("fetched").alias("fetched"), z("missing").alias("missing"),
                      z("no_container").alias("no_container"), z("containers").alias("containers"))
