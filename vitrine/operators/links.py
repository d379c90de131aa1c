"""Link traversal: home pages to menus, menus to listings, listings to products.

The crawl is three equi-joins from links to page snapshots. The snapshots
are chosen once, without bodies; each level joins its links to them and
fetches and parses the bodies of the pages it reached. The
settings-derived locale and shop tables come from one document and are
broadcast; every other join is left to the planner and adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import nodes as N
from ..functions.text import lower_each, normalize
from ..functions.urls import host, on_host, resolve, scheme, strip_fragment
from ..profiles import LISTING_QUERY_B, PROFILE_A, PROFILE_B
from ..sources.settings import locale_table, shop_table
from ..sources.tables import Crawl
from .elements import with_elements
from .snapshots import snapshot_keys, with_bodies


def locales(c: Crawl) -> DataFrame:
    """Locale dimension from one settings document, broadcast once its size is checked."""
    return c.dimension("locales", lambda: locale_table(c.settings))


def shops(c: Crawl) -> DataFrame:
    """Shop dimension from one settings document, broadcast once its size is checked."""
    return c.dimension("shops", lambda: shop_table(c.settings))


def shop_domains(c: Crawl) -> DataFrame:
    """``(shop, domain)`` of every configured locale's shop."""
    return c.small(locales(c).select("shop", "domain").distinct(), "locales")


def page_shops(c: Crawl) -> DataFrame:
    """``(shop, profile, domain)`` of the shops with configured locales: the shops whose pages are read."""
    loc = locales(c).where(F.col("domain").isNotNull()).select("shop", "profile", "domain").distinct()
    return c.small(loc, "locales")


def with_shop(df: DataFrame, c: Crawl, url_col: str = "url", how: str = "inner") -> DataFrame:
    """Attach ``shop, profile, domain`` of the configured shop whose domain is the URL's host."""
    s = page_shops(c).select("shop", "profile", "domain", F.lower("domain").alias("_host"))
    return (df.withColumn("_host", host(F.col(url_col)))
            .join(s, "_host", how).drop("_host"))


def snapshots(c: Crawl) -> DataFrame:
    """The snapshot of every URL without its body, chosen once per job for all joins."""
    return c.stage("snapshots", lambda: snapshot_keys(c.pages, *c.scope))


def shop_pages(c: Crawl, profile: str | None = None) -> DataFrame:
    """All fetches of pages on a shop host with ``shop, profile, domain``, of one layout's shops or of all.

    Shops are looked up where pages are read, so bodies of other hosts never move.
    """
    pages = with_shop(c.pages, c)
    return pages if profile is None else pages.where(F.col("profile") == profile)


def shop_snapshots(c: Crawl, pages: DataFrame) -> DataFrame:
    """Snapshots with bodies among ``pages``, some or all of :func:`shop_pages`."""
    return with_bodies(snapshots(c).select("url", "page_id"), pages, "shop", "profile", "domain")


def _href(n: Column) -> Column:
    return N.attr(n, "href")


def product_anchor(rule):
    """Node test for a layout B product link: the rule, and an href that is not fragment-only."""
    return lambda n: rule.test(n) & ~_href(n).startswith("#")


def _linkable(href: Column) -> Column:
    return (href != "") & ~href.startswith("#")


def _page_anchors(c: Crawl, profile: str | None) -> DataFrame:
    snaps = shop_snapshots(c, shop_pages(c, profile)).select("url", "page_id", "html", "shop", "domain", "profile")
    parsed = with_elements(snaps, keep={"a"})
    anchors = F.filter("nodes", lambda n: (n["tag"] == "a") & F.map_contains_key(n["attrs"], F.lit("href")))
    return parsed.select(
        "shop", "domain", F.col("url").alias("page_url"),
        F.posexplode(anchors).alias("link_ord", "n"),
    ).select("shop", "domain", "page_url", F.col("link_ord").cast("int").alias("link_ord"),
             _href(F.col("n")).alias("href"))


def allowed_links(c: Crawl) -> DataFrame:
    """Links of shop pages that stay on the shop's own host (no subdomains)."""
    a = _page_anchors(c, None).where(_linkable(F.col("href")))
    url = strip_fragment(resolve(F.col("page_url"), F.col("href")))
    out = a.select("shop", "page_url", "link_ord", url.alias("url"), "domain")
    keep = scheme(F.col("url")).isin("http", "https") & on_host(F.col("url"), F.col("domain"))
    return out.where(keep).select("shop", "page_url", "link_ord", "url")


def resolve_links(c: Crawl) -> DataFrame:
    """Every link of layout B pages made absolute against its page."""
    a = _page_anchors(c, "B").where(_linkable(F.col("href")))
    return a.select("page_url", "link_ord", "href",
                    strip_fragment(resolve(F.col("page_url"), F.col("href"))).alias("url"))


def home_pages(c: Crawl) -> DataFrame:
    """Parsed home page of each locale, one row per locale (pages without one give none)."""
    loc = locales(c)
    homes = snapshots(c).join(loc.select(F.col("baseURL").alias("url")).distinct(), "url")
    parsed = with_elements(with_bodies(homes, c.pages).select("url", "page_id", "html", *c.scope), keep={"a", "button"})
    return parsed.join(loc, parsed["url"] == loc["baseURL"], "inner").drop(parsed["url"])


def seed_join(c: Crawl) -> DataFrame:
    """Each locale with its home page snapshot; ``found`` is false where none was fetched."""
    loc = locales(c)
    keys = snapshots(c)
    j = loc.join(keys, loc["baseURL"] == keys["url"], "left")
    return j.select("shop", "locale_ord", "baseURL", "page_id",
                    F.col("page_id").isNotNull().alias("found"))


def category_links(c: Crawl) -> DataFrame:
    """Menu links of every locale home page, in page order, with label and heading."""
    return c.stage("category_links", lambda: _category_links(c))


def _category_links(c: Crawl) -> DataFrame:
    h = home_pages(c)
    a_rule, b_rule = PROFILE_A.menu_link, PROFILE_B.menu_link
    links = (F.when(F.col("profile") == "A", F.filter("nodes", a_rule.test))
             .when(F.col("profile") == "B",
                   F.filter("nodes", lambda n: b_rule.test(n) & ~_href(n).startswith("#"))))
    ex = h.select(*c.scope, "shop", "locale_ord", "profile", F.col("baseURL").alias("page_url"), "nodes",
                  F.posexplode(links).alias("link_ord", "n"))
    n = F.col("n")
    fourth = F.try_element_at(n["ancestors"], F.lit(4))
    heading_rule = PROFILE_B.menu_heading
    heading = N.first(F.filter("nodes", lambda b: heading_rule.test(b)
                               & F.array_contains(b["ancestors"], fourth)))
    is_a = F.col("profile") == "A"
    return ex.select(
        *c.scope, "shop", "locale_ord",
        F.col("link_ord").cast("int").alias("link_ord"),
        F.when(is_a, _href(n)).otherwise(
            strip_fragment(resolve(F.col("page_url"), _href(n)))).alias("url"),
        F.when(is_a, lower_each(n["text"])).otherwise(normalize(n["text"])).alias("label"),
        F.when(is_a, F.lit("")).otherwise(F.coalesce(normalize(heading["text"]), F.lit(""))).alias("heading"),
    )


def listing_urls(c: Crawl, links: DataFrame | None = None) -> DataFrame:
    """Layout B category links as whole-listing URLs (sort and page-size query appended)."""
    from .menus import profile_rows
    b = profile_rows(c, links if links is not None else category_links(c), "B")
    return b.select("shop", "locale_ord", "link_ord",
                    F.concat(F.col("url"), F.lit(LISTING_QUERY_B)).alias("url"))


def listing_join(c: Crawl) -> DataFrame:
    """Menu links (with context) to their listing snapshots; misses have ``found`` false."""
    return c.stage("listing_join", lambda: _listing_join(c))


def _listing_join(c: Crawl) -> DataFrame:
    from .menus import menu_context_a, menu_context_b
    cat = category_links(c)
    a = menu_context_a(c, cat)
    b = menu_context_b(c, cat).withColumn("url", F.concat(F.col("url"), F.lit(LISTING_QUERY_B)))
    links = a.unionByName(b)
    dom = shop_domains(c)
    links = links.join(dom, "shop", "inner").where(on_host(F.col("url"), F.col("domain"))).drop("domain")
    j = links.join(snapshots(c).select("url", "page_id", *c.scope), ["url", *c.scope], "left")
    return j.select(*c.scope, "shop", "locale_ord", "link_ord", "url", "sex", "category", "page_id",
                    F.col("page_id").isNotNull().alias("found"))


def product_links(c: Crawl) -> DataFrame:
    """Product anchors of every reached listing, with the context of the link that reached it."""
    lj = listing_join(c).where("found").join(
        c.small(locales(c).select("shop", "profile").distinct(), "locales"), "shop", "inner")
    parsed = with_elements(with_bodies(lj.select("page_id").distinct(), c.pages), keep={"a"})
    rows = lj.join(parsed, "page_id", "inner")
    a_rule, b_rule = PROFILE_A.product_link, PROFILE_B.product_link
    anchors = (F.when(F.col("profile") == "A", F.filter("nodes", a_rule.test))
               .when(F.col("profile") == "B", F.filter("nodes", product_anchor(b_rule))))
    ex = rows.select(*c.scope, "shop", "locale_ord", "link_ord", "profile", F.col("url").alias("listing_url"),
                     "sex", "category", F.posexplode(anchors).alias("item_ord", "n"))
    href = _href(F.col("n"))
    url = F.when(F.col("profile") == "A", href).otherwise(
        strip_fragment(resolve(F.col("listing_url"), href)))
    return ex.select(*c.scope, "shop", "locale_ord", "link_ord", F.col("item_ord").cast("int").alias("item_ord"),
                     url.alias("url"), "sex", "category")


def first_seen_links(c: Crawl) -> DataFrame:
    """One row per shop product URL with the context of its first sighting in crawl order."""
    return c.stage("first_seen_links", lambda: _first_seen_links(c))


def _first_seen_links(c: Crawl) -> DataFrame:
    dom = shop_domains(c)
    pl = product_links(c).join(dom, "shop", "inner").where(on_host(F.col("url"), F.col("domain")))
    first = pl.groupBy(*c.scope, "shop", "url").agg(
        F.min(F.struct("locale_ord", "link_ord", "item_ord", "sex", "category")).alias("f"),
        F.count("*").alias("sightings"))
    return first.select(*c.scope, "shop", "url", "f.locale_ord", "f.link_ord", "f.item_ord", "f.sex",
                        "f.category", F.col("sightings").cast("bigint").alias("sightings"))


def unvisited_links(c: Crawl, seen: DataFrame | None = None) -> DataFrame:
    """First-seen product links minus URLs that other runs visited: other than the current one, or than the link's own."""
    if seen is None:
        return c.stage("unvisited_links", lambda: _unvisited(c, first_seen_links(c)))
    return _unvisited(c, seen)


def _unvisited(c: Crawl, seen: DataFrame) -> DataFrame:
    if c.scope:
        marks = c.visited.select("url", F.col("run_id").alias("marked_by"))
        elsewhere = (seen["url"] == marks["url"]) & (seen["run_id"] != marks["marked_by"])
        kept = seen.join(marks, elsewhere, "left_anti")
    else:
        current = c.current_run.select("run_id")
        earlier = c.visited.where(F.col("run_id") != current.scalar()).select("url")
        kept = seen.join(earlier, "url", "left_anti")
    return kept.select(*c.scope, "shop", "url", "locale_ord", "link_ord", "item_ord", "sex", "category")


def product_page_join(c: Crawl, links: DataFrame | None = None) -> DataFrame:
    """New product links with their page snapshot; ``found`` false rows are the to-fetch list."""
    if links is None:
        return c.stage("product_page_join", lambda: _product_page_join(c, unvisited_links(c)))
    return _product_page_join(c, links)


def _product_page_join(c: Crawl, links: DataFrame) -> DataFrame:
    j = links.join(snapshots(c).select("url", "page_id", *c.scope), ["url", *c.scope], "left")
    return j.select(*c.scope, "shop", "url", "locale_ord", "sex", "category", "page_id",
                    F.col("page_id").isNotNull().alias("found"))
