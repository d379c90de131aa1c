"""Product presence on listings fetched repeatedly, over made-up fetches."""

import datetime as dt

from pyspark.sql import functions as F

from shop_pages import A_PRODUCT, B_QUERY, T0, a_listing, b_listing, crawl
from vitrine.operators.listings import listing_presence
from vitrine.profiles import PROFILE_A, PROFILE_B
from vitrine.schemas import TABLES
from vitrine.sources.tables import Crawl

A_SALE = "https://www.alpha.example/ru/sale.html"
B_SALE = "https://www.beta.example/ru_ru/sale/view-all.html" + B_QUERY


def _t(hours):
    return T0 + dt.timedelta(hours=hours)


def _us(hours):
    return int(_t(hours).timestamp()) * 1_000_000


def fetches():
    off_host = a_listing(4).replace("https://www.alpha.example/p/4.html", "https://shop.other.example/p/4.html")
    return [
        (1, None, A_SALE, _t(0), 200, a_listing(1, 2)),
        (2, None, A_SALE, _t(1), 200, a_listing(2, 3)),
        (2, None, A_SALE, _t(1), 200, a_listing(2, 3)),  # exact copy of a fetch
        (3, None, A_SALE, _t(2), 503, None),
        (4, None, A_SALE, _t(3), 200, a_listing(2)),
        (5, None, A_SALE, _t(4), 200, "<html><body>sold out</body></html>"),
        (6, 2, "https://www.alpha.example/p/1.html", _t(0), 200, A_PRODUCT),
        (7, 2, B_SALE, _t(5), 200, b_listing(7, 7)),
        (8, 2, "https://www.alpha.example/ru/other.html", _t(6), 200, off_host),
    ]


def test_presence_per_listing_and_product(spark):
    out = listing_presence(crawl(spark, page_rows=fetches())).select(
        "listing_url", "url", F.unix_micros("first_listed_at").alias("first"),
        F.unix_micros("last_listed_at").alias("last"), "fetches_listed", "listing_fetches")
    got = {(r.listing_url, r.url): (r.first, r.last, r.fetches_listed, r.listing_fetches) for r in out.collect()}
    p = "https://www.alpha.example/p/{}.html"
    assert got[(A_SALE, p.format(1))] == (_us(0), _us(0), 1, 4)
    assert got[(A_SALE, p.format(2))] == (_us(0), _us(3), 3, 4)
    assert got[(A_SALE, p.format(3))] == (_us(1), _us(1), 1, 4)
    b7 = "https://www.beta.example/ru_ru/productpage.7.html"
    assert got[(B_SALE, b7)] == (_us(5), _us(5), 1, 1)
    assert len(got) == 4


def test_prefilter_keeps_class_names_spelled_with_references(spark):
    bodies = [
        ("plain", "<a class='other' href='/x'>x</a>", False, False),
        ("literal", "<a class='item-link' href='/x'>x</a>", False, True),
        ("numeric", "<a class='item&#45;link' href='/x'>x</a>", True, True),
        ("named", "<a class='&lowbar;item item' href='/x'>x</a>", True, False),
    ]
    df = spark.createDataFrame([(k, b) for k, b, _, _ in bodies], "k string, html string")
    got = {r.k: (r.a, r.b) for r in df.select(
        "k", PROFILE_A.product_link.may_match(F.col("html")).alias("a"),
        PROFILE_B.product_link.may_match(F.col("html")).alias("b")).collect()}
    for k, _, a, b in bodies:
        assert got[k] == (a, b), k


def test_listing_with_referenced_class_name_is_read(spark):
    body = b_listing(7).replace('class="item-link"', 'class="item&#45;link"')
    rows = [(1, None, B_SALE, _t(0), 200, body)]
    got = listing_presence(crawl(spark, page_rows=rows)).select("url").collect()
    assert [r.url for r in got] == ["https://www.beta.example/ru_ru/productpage.7.html"]


def test_presence_does_not_depend_on_partitioning(spark):
    c = crawl(spark, page_rows=fetches())
    frames = {name: c.table(name) for name in TABLES}
    results = []
    for n in (1, 7):
        spread = Crawl(spark, {**frames, "crawled_pages": frames["crawled_pages"].repartition(n)})
        results.append(sorted(tuple(r) for r in listing_presence(spread).collect()))
    assert results[0] == results[1] and results[0]
