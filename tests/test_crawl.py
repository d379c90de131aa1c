"""End-to-end crawl over a small made-up shop pair."""

import datetime as dt

from shop_pages import A_HOME, B_QUERY, T0, crawl
from vitrine.operators import catalog, links, menus
from vitrine.plans.crawl import catalog_run
from vitrine.schemas import PRODUCT


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_menu_context_a(spark):
    got = rows(menus.menu_context_a(crawl(spark)), "link_ord", "sex", "category")
    assert got[:4] == [(0, "", "new"), (1, "женщины", "new"), (2, "женщины", " dresses "),
                       (3, "мужчины", " dresses ")]


def test_menu_context_b_and_headings(spark):
    c = crawl(spark)
    got = rows(menus.menu_context_b(c), "link_ord", "url", "sex", "category")
    assert got == [
        (0, "https://www.beta.example/ru_ru/woman/coats.html", "женщины", "coats"),
        (1, "https://www.beta.example/ru_ru/towels.html", "женщины", "home"),
        (2, "https://www.beta.example/ru_ru/gifts.html", "женщины", ""),
        (3, "https://www.beta.example/ru_ru/kids/hats.html", "дети", "hats"),
    ]


def test_listing_join_skips_other_hosts_and_reports_misses(spark):
    got = rows(links.listing_join(crawl(spark)), "shop", "link_ord", "found")
    assert ("alpha", 4, True) not in got and ("alpha", 4, False) not in got
    assert ("alpha", 1, False) in got and ("alpha", 0, True) in got
    beta = [r for r in got if r[0] == "beta"]
    assert beta == [("beta", 0, True), ("beta", 1, False), ("beta", 2, False), ("beta", 3, False)]


def test_first_seen_keeps_earliest_context(spark):
    got = {r.url: r for r in links.first_seen_links(crawl(spark)).collect()}
    p2 = got["https://www.alpha.example/p/2.html"]
    assert (p2.link_ord, p2.item_ord, p2.sex, p2.category, p2.sightings) == (0, 1, "", "new", 3)
    p3 = got["https://www.alpha.example/p/3.html"]
    assert (p3.link_ord, p3.sex, p3.category) == (2, "женщины", " dresses ")
    assert "https://www.beta.example/ru_ru/productpage.7.html" in got


def test_new_products_fields(spark):
    visited = [("https://www.alpha.example/p/2.html", 1, T0 - dt.timedelta(days=29))]
    c = crawl(spark, visited=visited)
    ppj = rows(links.product_page_join(c), "url", "found")
    assert ppj == [("https://www.alpha.example/p/1.html", True),
                   ("https://www.alpha.example/p/3.html", False),
                   ("https://www.beta.example/ru_ru/productpage.7.html", True)]
    prods = {r.shop: r for r in catalog.new_products(c).collect()}
    a, b = prods["alpha"], prods["beta"]
    assert (a.name, a.color, a.article, a.description) == ("linen shirt", "navy", "AB/123", "relaxed fit.")
    assert (a.price, a.currency, a.sizes) == (29.989999771118164, "EUR", ["s", "xl"])
    assert a.stock_image_urls == ["//img.example/1.jpg", ""] and a.composition is None
    assert (a.sex, a.category, a.run_id, a.insert_date) == ("", "new", 2, "2026-10-01T08:00:00Z")
    assert (b.name, b.color, b.article, b.description) == ("Wool COAT", "Grey", "0042", "fully lined.")
    assert (b.price, b.currency, b.sizes, b.stock_image_urls) == (1999.0, "RUB", ["S", "XL"], ["//img.example/2.jpg"])
    assert [tuple(t) for t in b.composition] == [("Shell", "wool", "80%"), ("Shell", "nylon", "20%"),
                                                 ("", "cotton", "100%")]
    assert (b.sex, b.category) == ("женщины", "coats")
    assert len(a.id) == 24 and a.id != b.id and all(ch in "0123456789abcdef" for ch in a.id)


def test_ids_do_not_depend_on_partitioning(spark):
    c = crawl(spark)
    one = rows(catalog.product_ids(c), "url", "root_ord", "id")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        two = rows(catalog.product_ids(crawl(spark)), "url", "root_ord", "id")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one == two


def test_missing_home_page_is_reported(spark):
    c = crawl(spark, page_rows=[r for r in __import__("shop_pages").pages() if r[2] != A_HOME])
    got = rows(links.seed_join(c), "shop", "found")
    assert got == [("alpha", False), ("beta", True)]
    assert B_QUERY.startswith("?sort")


def test_product_records_have_the_store_schema(spark):
    recs = catalog.product_records(crawl(spark))
    want = spark.createDataFrame([], PRODUCT).schema
    assert [(f.name, f.dataType.simpleString()) for f in recs.schema.fields] == \
           [(f.name, f.dataType.simpleString()) for f in want.fields]
    by_shop = {r.shop: r for r in recs.collect()}
    assert by_shop["beta"].data.composition[0].asDict() == {"part": "Shell", "material": "wool", "percent": "80%"}
    assert by_shop["alpha"].metaInformation.shopName == "alpha"
