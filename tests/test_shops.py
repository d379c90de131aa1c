"""Images to cut out, matches between shops and alarms against plain-Python versions. All rows are made up."""

import datetime as dt
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shop_pages import T0, crawl
from vitrine.operators import matches
from vitrine.operators.alarms import shop_alarms
from vitrine.operators.images import cutout_list
from vitrine.operators.matches import shop_matches
from vitrine.schemas import TABLES
from vitrine.streaming.alarms import read_alarms, watch
from vitrine.streaming.pages import page_stream

rng = random.Random(41)


def product(key, shop="alpha", url="https://a.example/p/1.html", name=None, color=None, description=None, done="", images=()):
    data = (name, color, None, description, None, None, None, None, None, None if images is None else (done, list(images)))
    return key, (None, None, None, shop, None, url, None), data, 1, shop


def test_images_are_listed_once_with_all_their_products(spark):
    rows = [product("b", images=["//i.example/1.jpg", "//i.example/1.jpg", "2.jpg#x", "#top", "", None, "mailto:x"]),
            product("a", url="http://b.example/", done=None, images=["https://i.example/1.jpg", "ftp://i.example/3.jpg"]),
            product("c", done="https://i.example/cut.png", images=["https://i.example/4.jpg"]),
            product("d", url=None, images=["5.jpg", "//i.example/5.jpg", "http://i.example/5.jpg"]), product("e", images=None)]
    found = {r.image_url: r.ids for r in cutout_list(spark.createDataFrame(rows, TABLES["stored_products"])).collect()}
    assert found == {"https://i.example/1.jpg": ["a", "b"], "https://a.example/p/2.jpg": ["b"], "http://i.example/5.jpg": ["d"]}


@pytest.mark.parametrize("frequent, pack", [(matches.FREQUENT, matches.PACK), (5, 7)])
def test_matches_equal_a_comparison_of_all_products(spark, monkeypatch, frequent, pack):
    monkeypatch.setattr(matches, "FREQUENT", frequent)
    monkeypatch.setattr(matches, "PACK", pack)
    words = ["Wool", "wool", "Coat", "red", "İnce", "ΣΑΣ", "a,", "a", "lined", "long", "soft", "green"]

    def text(most):
        return None if rng.random() < 0.1 else rng.choice((" ", "\n", "\t  ")).join(rng.choices(words, k=rng.randint(0, most)))

    rows = [product(f"{i:03}", rng.choice(("x", "y", "Y")), name=text(4), color=text(1), description=text(6)) for i in range(250)]
    rows += [product("none", "x"), product("blank", "y", name=" \n")]

    def own(row):
        joined = " ".join(value or "" for value in (row[2][0], row[2][1], row[2][3]))
        return {"".join("i" if c == "İ" else c.lower() for c in word) for word in re.split("[ \n\t]+", joined) if word}

    sets, best = {row[0]: (row[4], own(row)) for row in rows}, {}
    for key, (shop, one) in sets.items():
        for other, (other_shop, two) in sets.items():
            if shop != other_shop and one & two and Fraction(len(one & two), len(one | two)) >= Fraction(3, 5):
                rank = -Fraction(len(one & two), len(one | two)), other
                best[key, other_shop] = min(best.get((key, other_shop), rank), rank)
    c = crawl(spark, stored_products=rows)
    found = shop_matches(c).collect()
    assert len(found) == len(best) > 50
    assert {(r.id, r.match_shop): (r.similarity, r.match_id) for r in found} == {k: (float(-s), i) for k, (s, i) in best.items()}
    # where every word is frequent, nearly all products share one: no pair is made for it
    assert (c.stage("rare_words", None).count() == 0) == (frequent > 5)


def alarms(fetches, latest, most):
    """The rule applied fetch by fetch."""
    found = []
    for shop in {row[0] for row in fetches}:
        recent, current = [], None
        for _, page_id, at, failed in sorted((row for row in fetches if row[0] == shop), key=lambda row: (row[2], row[1])):
            recent = [*recent, failed][-latest:]
            if current is None and sum(recent) >= most:
                current = [shop, page_id, at, None, 0, 0]
                found.append(current)
            elif current and sum(recent) == 0:
                current[3], current = at, None
            if current:
                current[4] += 1
                current[5] += failed
    return sorted(map(tuple, found))


def made_up_fetches(n):
    chance, rows = 0.0, []
    for page_id in range(n):
        chance = rng.choice((0.0, 0.05, 0.5)) if rng.random() < 0.03 else chance
        at = dt.datetime(2026, 10, 1) + dt.timedelta(seconds=rng.randrange(0, n, 7))
        rows.append((rng.choice("xxxy"), page_id, at, int(rng.random() < chance)))
    return rows


def test_alarms_equal_the_rule_applied_fetch_by_fetch(spark):
    rows = made_up_fetches(12_000)  # several pieces
    df = spark.createDataFrame(rows, "shop string, page_id bigint, fetched_at timestamp, failed int").repartition(5)
    for latest, most in ((20, 3), (5, 1)):
        found = [(r.shop, r.page_id, r.opened_at, r.closed_at, r.fetches, r.failures) for r in shop_alarms(df, latest, most).collect()]
        assert sorted(found) == alarms(rows, latest, most) and len(found) > 10


def test_late_fetches_correct_alarms_across_restarts(spark, tmp_path):
    c = crawl(spark)
    rows = [(i, None, "https://www.alpha.example/x", T0 + dt.timedelta(minutes=i), *((503, None) if i in (10, 12, 15, 60) else (404, "gone")))
            for i in range(70)]
    arrivals, out, checkpoint = (str(tmp_path / name) for name in ("pages", "fetches", "checkpoint"))

    def arrive(some):
        spark.createDataFrame(some, TABLES["crawled_pages"]).coalesce(1).write.mode("append").parquet(arrivals)
        watch(c, page_stream(spark, arrivals), out, checkpoint).awaitTermination()
        return [(r.shop, r.page_id, r.fetches, r.failures) for r in read_alarms(c, out).where(F.col("closed_at").isNotNull()).collect()]

    assert arrive([row for row in rows if row[0] != 12]) == []
    assert arrive([rows[12], rows[15], (99, None, "https://elsewhere.example/", T0, 503, None)]) == [("alpha", 15, 20, 1)]
