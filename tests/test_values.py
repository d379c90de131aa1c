"""Results worked out by hand over small made-up shops, exports and fetches."""

import json

from pyspark.sql import functions as F

from shop_pages import A_HOME, B_HOME, T0, crawl, pages
from test_streams import _drop
from vitrine.operators.fields import shop_containers
from vitrine.operators.links import allowed_links
from vitrine.operators.store import export_reconcile
from vitrine.schemas import PRODUCT, TABLES
from vitrine.sources.exports import product_scan
from vitrine.streaming.pages import page_stream, read_progress, run_progress


def test_allowed_links_stay_on_the_host(spark):
    homes = allowed_links(crawl(spark)).where(F.col("page_url").isin(A_HOME, B_HOME))
    got = sorted((r.shop, r.link_ord, r.url) for r in homes.collect())
    alpha, beta = "https://www.alpha.example/ru", "https://www.beta.example/ru_ru"
    assert got == [("alpha", 0, f"{alpha}/new.html"), ("alpha", 1, f"{alpha}/women.html"),
                   ("alpha", 2, f"{alpha}/dresses.html"), ("alpha", 3, f"{alpha}/men.html"),
                   ("beta", 0, f"{beta}/woman/coats.html"), ("beta", 1, f"{beta}/towels.html"),
                   ("beta", 2, f"{beta}/gifts.html"), ("beta", 4, f"{beta}/kids/hats.html")]


def exports(spark):
    def line(key, **data):
        return json.dumps({"_id": {"$oid": key}, "metaInformation": {"url": f"u/{key}", "shopName": "x"}, "data": data})

    docs = [line("a", name="coat", sizes=["S"], price={"price": 5.5, "currency": "EUR"}), line("b"), line("b"),
            line("c", name=7), line("d") + "}", "[1]"]
    return spark.createDataFrame(list(enumerate(docs)), TABLES["product_exports"])


def test_export_lines_are_decoded_or_explained(spark):
    rows = {r.line_no: r for r in product_scan(exports(spark)).collect()}
    first = rows[0]
    assert (first.id, first.url, first.shop_name, first.name, first.sizes, first.price, first.currency) == (
        "a", "u/a", "x", "coat", ["S"], 5.5, "EUR")
    assert [rows[n].ok for n in range(6)] == [True, True, True, False, False, False]
    assert all(rows[n].error and rows[n].id is None for n in (3, 4, 5)) and first.error is None


def test_reconcile_names_missing_extra_and_repeated_ids(spark):
    stored = spark.createDataFrame([(key, None, None, 1, "x") for key in "abc"], PRODUCT)
    got = {r.id: (r.status, r.export_lines) for r in export_reconcile(exports(spark), stored).collect()}
    assert got == {"b": ("repeated", 2), "c": ("missing", 0)}
    got = {r.id: (r.status, r.export_lines) for r in export_reconcile(exports(spark), stored.where("id != 'a'")).collect()}
    assert got["a"] == ("extra", 1)


def test_run_progress_counts_each_fetch_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    _drop(tmp_path / "in", "a", pages() + pages()[:2])
    stream = page_stream(spark, str(tmp_path / "in"))
    run_progress(crawl(spark), stream, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    rows = read_progress(spark, str(tmp_path / "out")).withColumn("last_at", F.unix_timestamp("last_at"))
    start = int(T0.timestamp())
    assert sorted(tuple(r) for r in rows.collect()) == [(2, "alpha", 8, 1, start + 86400), (2, "beta", 3, 0, start + 480)]


def test_bodies_are_moved_by_page_id_only(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = shop_containers(crawl(spark), "B")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    exchanges = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert exchanges and all("hashpartitioning(page_id" in line for line in exchanges)
    assert "Filter" in plan[plan.index("MapInArrow"):]
