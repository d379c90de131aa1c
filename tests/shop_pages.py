"""A tiny two-shop crawl for tests. All pages, settings and URLs are made up."""

import datetime as dt
import json

from vitrine.schemas import TABLES
from vitrine.sources.tables import Crawl

A_HOME = "https://www.alpha.example/ru/"
B_HOME = "https://www.beta.example/ru_ru/index.html"
B_QUERY = "?sort=stock&image-size=small&image=model&offset=0&page-size=10000"

SETTINGS = {
    "kafkaConfig": {"topic": "keys"},
    "scraperConfig": {
        "locales": {
            "alpha": [{"baseURL": A_HOME, "alpha3Code": "RUS", "localeLCID": "ru",
                       "maleTranslation": "муж", "femaleTranslation": "женщ", "kidsTranslation": "дети"}],
            "beta": [{"baseUrl": B_HOME, "alpha3Code": "RUS", "localeLCID": "ru",
                      "maleTranslation": "муж", "femaleTranslation": "женщ", "kidsTranslation": "дети"}],
        },
        "shops": {"alpha": {"profile": "A", "domain": "www.alpha.example"},
                  "beta": {"profile": "B", "domain": "www.beta.example"}},
    },
}

A_MENU = """<html><body><nav><ul>
<li><a class="_category-link" href="https://www.alpha.example/ru/new.html">New</a></li>
<li><a class="_category-link" href="https://www.alpha.example/ru/women.html">Женщины</a></li>
<li><a class="_category-link" href="https://www.alpha.example/ru/dresses.html"> Dresses </a></li>
<li><a class="_category-link" href="https://www.alpha.example/ru/men.html">Мужчины</a></li>
<li><a class="_category-link" href="https://m.alpha.example/ru/app.html">App</a></li>
<li><a class="_category-link">Help</a></li>
</ul></nav></body></html>"""

B_MENU = """<html><body><nav>
<div class="s"><button class="menu__title-button"> Женщины </button><div><ul>
<li><a class="menu__sub-link" href="woman/coats.html"> Coats </a></li></ul></div></div>
<div class="s"><button class="menu__title-button">Home</button><div><ul>
<li><a class="menu__sub-link" href="/ru_ru/towels.html">Towels</a></li></ul></div></div>
<div class="s"><div><div><ul><li><a class="menu__sub-link" href="../ru_ru/gifts.html#top">Gifts</a></li></ul></div></div></div>
<div class="s"><button class="menu__title-button">Дети</button><div><ul>
<li><a class="menu__sub-link" href="#top">Top</a></li>
<li><a class="menu__sub-link" href="kids/hats.html">Hats</a></li></ul></div></div>
</nav></body></html>"""


def a_listing(*keys):
    items = "".join(f'<li><a class="_item item" href="https://www.alpha.example/p/{k}.html">x</a></li>'
                    for k in keys)
    return f"<html><body><ul>{items}</ul></body></html>"


def b_listing(*keys):
    items = "".join(f'<li><a class="item-link" href="/ru_ru/productpage.{k}.html#img">x</a></li>' for k in keys)
    return f'<html><body><ul>{items}<li><a class="item-link" href="#more">more</a></li></ul></body></html>'


A_PRODUCT = """<html><body><section class="content-main" id="main">
  <h1 class="product-name"> Linen SHIRT <span>details</span></h1>
  <span class="_colorName"> Navy </span><span data-qa-qualifier="ref">AB/123</span>
  <p class="description"> Relaxed FIT. </p>
  <div><div class="media-wrap image-wrap"><a href="//img.example/1.jpg"></a></div><div class="media-wrap image-wrap"></div></div>
  <div><span class="size-name"> S </span><span class="size-name">XL</span></div>
  <script>[{"offers":{"price":"29.99","priceCurrency":"EUR"}}]</script>
</section></body></html>"""

B_PRODUCT = """<html><body><div class="module product-description sticky-wrapper">
  <h1 class="primary product-item-headline"> Wool COAT </h1>
  <span class="price-value"> 1 999 руб. </span>
  <a class="filter-option miniature active" title="Grey" data-color="Grey" data-articlecode="0042"></a>
  <p class="pdp-description-text"> Fully LINED. </p>
  <ul><li class="article-composition pdp-description-list-item"><ul><li>Shell: wool 80%, nylon 20%</li><li>cotton 100%</li></ul></li></ul>
</div>
<script>var p = {'image': isDesktop ? '//img.example/2.jpg' : '', 'sizes':[{"name":"S"},{"name":"XL"}]};</script>
</body></html>"""

T0 = dt.datetime(2026, 10, 1, 8, 0, tzinfo=dt.timezone.utc)


def pages():
    rows = [
        (A_HOME, A_MENU),
        ("https://www.alpha.example/ru/new.html", a_listing(1, 2)),
        ("https://www.alpha.example/ru/dresses.html", a_listing(2, 3)),
        ("https://www.alpha.example/ru/men.html", a_listing(2)),
        ("https://www.alpha.example/p/1.html", A_PRODUCT),
        ("https://www.alpha.example/p/2.html", A_PRODUCT.replace("Linen", "Wool")),
        (B_HOME, B_MENU),
        ("https://www.beta.example/ru_ru/woman/coats.html" + B_QUERY, b_listing(7)),
        ("https://www.beta.example/ru_ru/productpage.7.html", B_PRODUCT),
    ]
    out = []
    for i, (url, html) in enumerate(rows):
        out.append((i + 1, 2, url, T0 + dt.timedelta(minutes=i), 200, html))
    # a later refetch and a failed fetch of the same product page
    out.append((100, 2, "https://www.alpha.example/p/1.html", T0 + dt.timedelta(days=1), 200, "<html></html>"))
    out.append((101, 2, "https://www.alpha.example/p/1.html", T0 - dt.timedelta(days=1), 503, None))
    return out


def crawl(spark, visited=(), run_id=None, page_rows=None, **tables):
    """The made-up crawl; ``tables`` gives rows of further input tables by name."""
    frames = {
        "crawled_pages": spark.createDataFrame(page_rows or pages(), TABLES["crawled_pages"]),
        "shop_settings": spark.createDataFrame(
            [(1, json.dumps(SETTINGS, ensure_ascii=False), T0)], TABLES["shop_settings"]),
        "currency_tokens": spark.createDataFrame([("руб.", "RUB"), ("€", "EUR")], TABLES["currency_tokens"]),
        "crawl_runs": spark.createDataFrame(
            [(1, 1, T0 - dt.timedelta(days=30), T0 - dt.timedelta(days=29), "finished"),
             (2, 1, T0, None, "running")], TABLES["crawl_runs"]),
        "stored_products": spark.createDataFrame([], TABLES["stored_products"]),
        "product_exports": spark.createDataFrame([], TABLES["product_exports"]),
        "visited_urls": spark.createDataFrame(list(visited), TABLES["visited_urls"]),
        "late_pages": spark.createDataFrame([], TABLES["late_pages"]),
        "backup_exports": spark.createDataFrame([], TABLES["backup_exports"]),
    }
    frames |= {name: spark.createDataFrame(rows, TABLES[name]) for name, rows in tables.items()}
    return Crawl(spark, frames, run_id=run_id)
