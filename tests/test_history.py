"""Runs kept apart, prices over runs, delisted products, the fetch plan and the backfill. All pages are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shop_pages import A_HOME, A_MENU, A_PRODUCT, B_QUERY, T0, a_listing, crawl, pages
from vitrine.operators import history, links
from vitrine.operators.fetch_plan import fetch_plan
from vitrine.sources.tables import Crawl

P = "https://www.alpha.example/p/{}.html"
NEW = "https://www.alpha.example/ru/new.html"


def run_pages(run_id, start, listed, products):
    """A run's fetches: the home page, one listing, and product pages given as {key: price}."""
    found = [(A_HOME, A_MENU), (NEW, a_listing(*listed))]
    found += [(P.format(k), A_PRODUCT.replace("29.99", price)) for k, price in products.items()]
    return [(run_id * 1000 + i, run_id, url, start + dt.timedelta(minutes=i), 200, html)
            for i, (url, html) in enumerate(found)]


def two_runs():
    return (run_pages(1, T0 - dt.timedelta(days=30), (1, 2), {1: "10", 2: "20"})
            + run_pages(2, T0, (2, 3), {1: "12.5", 2: "x", 3: "30"}))


RUNS = [(1, 1, T0 - dt.timedelta(days=30), None, "finished"), (2, 1, T0, None, "finished"),
        (3, 1, T0 + dt.timedelta(days=1), None, "running")]


def product(id, url, run_id, price=1.0, currency="EUR"):
    data = (None,) * 8 + ((price, currency), None)
    return id, (None,) * 5 + (url, None), data, run_id, "alpha"


def test_runs_kept_apart_equal_runs_followed_alone(spark, sf0001):
    c = Crawl.open(spark, sf0001)
    together = links.first_seen_links(c.by_run())
    for run_id in (3, 4, 5):
        frames = {"crawled_pages": c.pages.where(F.col("run_id") == run_id), "shop_settings": c.settings}
        alone = links.first_seen_links(Crawl(spark, frames))
        own = together.where(F.col("run_id") == run_id).drop("run_id")
        assert sorted(own.collect()) == sorted(alone.select(own.columns).collect())


def test_price_history(spark):
    stored = [product("b", P.format(1), 1, 99.0), product("a", P.format(1), 1, 11.0), product("c", None, 1),
              product("d", P.format(9), 1, None, None)]
    late = [(5000, 2, P.format(1), T0 - dt.timedelta(minutes=1), 200, A_PRODUCT.replace("29.99", "13"))]
    c = crawl(spark, page_rows=two_runs(), crawl_runs=RUNS, stored_products=stored, late_pages=late)
    got = {(r.url, r.run_id): (r.price, r.currency, r.previous_price) for r in history.price_history(c).collect()}
    assert got == {
        (P.format(1), 1): (11.0, "EUR", None), (P.format(1), 2): (13.0, "EUR", 11.0),
        (P.format(2), 1): (20.0, "EUR", None), (P.format(2), 2): (0.0, "", None),
        (P.format(3), 2): (30.0, "EUR", None), (P.format(9), 1): (0.0, "", None),
    }


def test_delisted_products(spark):
    stored = [product("a", P.format(1), 1), product("b", P.format(2), 1), product("c", P.format(8), 1),
              product("d", P.format(8), 2), product("e", P.format(8), 3), product("f", None, 1)]
    c = crawl(spark, page_rows=two_runs(), crawl_runs=RUNS, stored_products=stored)
    got = sorted((r.id, r.url, r.last_run_id) for r in history.delisted_products(c).collect())
    assert got == [("a", P.format(1), 1), ("c", P.format(8), None)]


def test_fetch_plan(spark):
    b = "https://www.beta.example/ru_ru/"
    failed = (900, 2, P.format(3), T0, 503, None)
    cut = [(*r[:5], r[5].replace("</html>", "")) if "productpage" in r[2] else r for r in pages()]
    got = {(r.url, r.level, r.reason) for r in fetch_plan(crawl(spark, page_rows=cut + [failed])).collect()}
    assert got == {
        ("https://www.alpha.example/ru/women.html", "listing", "missing"),
        (b + "towels.html" + B_QUERY, "listing", "missing"), (b + "gifts.html" + B_QUERY, "listing", "missing"),
        (b + "kids/hats.html" + B_QUERY, "listing", "missing"),
        (P.format(3), "product", "failed"), (b + "productpage.7.html", "product", "truncated"),
    }
