"""Golden cases for the field expressions, on rows the tests build."""

import pytest
from pyspark.sql import functions as F

from vitrine.functions.text import normalize
from vitrine.functions.urls import resolve, strip_fragment
from vitrine.operators.fields import (distinct_triples, line_items, price_run, script_images,
                                      script_sizes, with_offer_price)

OFFER_CASES = [
    ('[{"offers":{"price":"29.99","priceCurrency":"EUR"}}]', 29.989999771118164, "EUR"),
    ('[{"offers":{"price":"5"}},{"offers":{"price":"9"}}]', 5.0, ""),
    ('[{"offers":{"price":29.99,"priceCurrency":"EUR"}}]', 0.0, ""),
    ('[{"offers":{"price":"19,99","priceCurrency":"EUR"}}]', 0.0, ""),
    ('[{"offers":{"price":" 1.5 ","priceCurrency":"EUR"}}]', 0.0, ""),
    ('[{"offers":{"price":"1e50","priceCurrency":"EUR"}}]', 0.0, ""),
    ('{"offers":{"price":"5","priceCurrency":"EUR"}}', 0.0, ""),
    ('[{"offers":{"price":"5","priceCurrency":"EUR"}}]var a=1;', 0.0, ""),
    ("[]", 0.0, ""),
    ("", 0.0, ""),
    ('  [{"offers":{"price":"-2.5e1","priceCurrency":"USD"}}]\n', -25.0, "USD"),
]


def test_offer_prices(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _, _) in enumerate(OFFER_CASES)], "i int, script string")
    got = {r.i: (r.price, r.currency) for r in with_offer_price(df).collect()}
    for i, (_, price, cur) in enumerate(OFFER_CASES):
        assert got[i] == (price, cur), OFFER_CASES[i][0]


SIZE_CASES = [
    ("""x 'sizes':[{"name":"S"},{"name":"S"},{}] y""", ["S", "S", ""]),
    ("""'sizes':[{"name":"M"}] 'sizes':[{"name":"L"}]""", ["M"]),
    ("'sizes':[]", None),
    ("'sizes':[{'name':'S'}]", None),
    ("""'sizes':[{"name":"S","codes":[1]}]""", None),
    ("<p>no marker here</p>", None),
    ("""'sizes':[{"name":"XL"}""", None),
]


def test_script_sizes(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(SIZE_CASES)], "i int, html string")
    got = {r.i: r.sizes for r in df.select("i", script_sizes(F.col("html")).alias("sizes")).collect()}
    for i, (_, want) in enumerate(SIZE_CASES):
        assert got[i] == want, SIZE_CASES[i][0]


COMPOSITION_CASES = [
    (["Shell: cotton 95%, elastane 5%"], [("Shell", "cotton", "95%"), ("Shell", "elastane", "5%")]),
    (["wool 50%, silk 50%", "wool 50%"], [("", "wool", "50%"), ("", "silk", "50%")]),
    ([" Lining : silk 100%"], [(" Lining ", "silk", "100%")]),
    (["organic cotton 60%, linen 40%"], [("", "linen", "40%")]),
    (["100% cotton"], [("", "100%", "cotton")]),
    (["Top: Shell: wool 100%"], None),
    ([], None),
]


def test_composition(spark):
    df = spark.createDataFrame([(i, ls) for i, (ls, _) in enumerate(COMPOSITION_CASES)],
                               "i int, lines array<string>")
    got = {r.i: r.c for r in df.select("i", distinct_triples(F.col("lines")).alias("c")).collect()}
    for i, (_, want) in enumerate(COMPOSITION_CASES):
        have = None if got[i] is None else [tuple(t) for t in got[i]]
        assert have == want, COMPOSITION_CASES[i][0]


def test_composition_items_keep_repeats_per_line(spark):
    df = spark.createDataFrame([("wool 50%, wool 50%, a b c",)], "line string")
    items = df.select(line_items(F.col("line")).alias("it")).first().it
    assert [tuple(t) for t in items] == [("", "wool", "50%"), ("", "wool", "50%")]


DISPLAY_CASES = [
    ("1 999 руб.", 1999.0, "руб."),
    ("$1,299.50", 1299.5, "$"),
    ("19,99 €", 19.99, "€"),
    ("sold out", 0.0, None),
    ("BYN 12.5", 12.5, "byn"),
    ("1 234,5 ₽", 1234.5, "₽"),
    ("1.299", 1299.0, ""),
]


def test_display_price_grammar(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(DISPLAY_CASES)], "i int, t string")
    pr = price_run(F.col("t"))
    rows = df.select("i", pr["has"].alias("has"), pr["number"].try_cast("double").alias("n"),
                     pr["token"].alias("token")).collect()
    got = {r.i: r for r in rows}
    for i, (text, price, token) in enumerate(DISPLAY_CASES):
        r = got[i]
        if token is None:
            assert not r.has, text
        else:
            assert (r.n, r.token) == (price, token), text


def test_normalize_maps_each_character(spark):
    df = spark.createDataFrame([(" \t İnce ΣΟΦΙΑ \n",), ("\r x  ",), (None,)], "s string")
    got = [r.n for r in df.select(normalize(F.col("s")).alias("n")).collect()]
    assert got == ["ince σοφια", "\r x  ", None]


@pytest.mark.parametrize("base,href,want", [
    ("https://h.example/ru_ru/index.html", "woman/dresses.html", "https://h.example/ru_ru/woman/dresses.html"),
    ("https://h.example/ru_ru/index.html", "../ru_ru/x.html", "https://h.example/ru_ru/x.html"),
    ("https://h.example/a/b/c", "../../../../g", "https://h.example/g"),
    ("https://h.example/a/b/c", "/p/./q/../r?x=1#f", "https://h.example/p/r?x=1"),
    ("https://h.example/a/b/c", "//cdn.example/i.jpg", "https://cdn.example/i.jpg"),
    ("https://h.example/a/b/c?q=1", "?z=2", "https://h.example/a/b/c?z=2"),
    ("https://h.example/a/b/c", "HTTPS://Other.example/./x/..", "HTTPS://Other.example/"),
    ("https://h.example/a/b/", ".", "https://h.example/a/b/"),
    ("https://h.example", "x", "https://h.example/x"),
])
def test_reference_resolution(spark, base, href, want):
    df = spark.createDataFrame([(base, href)], "b string, h string")
    got = df.select(strip_fragment(resolve(F.col("b"), F.col("h"))).alias("u")).first().u
    assert got == want


def test_script_images_first_five_with_duplicates(spark):
    body = "".join(f"{{'image': isDesktop ? '//i/{k}.jpg' : ''}}" for k in [1, 1, 2, 3, 4, 5, 6])
    df = spark.createDataFrame([(body,), ("'image': isDesktop ? ''",)], "html string")
    got = [r.x for r in df.select(script_images(F.col("html")).alias("x")).collect()]
    assert got[0] == ["//i/1.jpg", "//i/1.jpg", "//i/2.jpg", "//i/3.jpg", "//i/4.jpg"]
    assert got[1] == []
