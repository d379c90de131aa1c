"""Plan shape: size-checked broadcasts, no cartesian products, no row-at-a-time Python."""

import pytest

from vitrine import jobs
from vitrine.functions import html
from vitrine.operators import catalog, fields, history, links, snapshots
from vitrine.operators.elements import page_elements
from vitrine.operators.links import with_shop
from vitrine.operators.listings import listed_products
from vitrine.operators.snapshots import with_bodies
from vitrine.plans.broadcast import bounded, fits, sifted
from vitrine.sources.tables import Crawl


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_auto_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_fits_counts_rows(spark):
    df = spark.range(10)
    assert fits(df, 10)
    assert not fits(df, 9)


def test_bounded_broadcasts_only_within_limit(spark, no_auto_broadcast):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(5).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in _plan(big.join(bounded(small, 5), "k"))
    plan = _plan(big.join(bounded(small, 4), "k"))
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan


def test_dimension_joins_broadcast(spark, sf0001, no_auto_broadcast):
    # run and shop keys have a handful of values; these joins must not shuffle on them
    assert "BroadcastHashJoin" in _plan(jobs.late_fetches(spark, sf0001))
    assert "BroadcastHashJoin" in _plan(jobs.run_durations(spark, sf0001))
    c = Crawl.open(spark, sf0001)
    assert "BroadcastHashJoin" in _plan(with_shop(c.pages.select("url"), c))


@pytest.mark.parametrize("name", ["catalog_union", "crawl_coverage", "page_snapshots", "store_dedup",
                                  "export_reconcile", "product_scan"])
def test_no_cartesian_or_python_udf(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_pages_are_parsed_by_more_tasks_than_cores(spark, sf0001):
    # tasks joined by their size would leave about one for each core, and the last of them alone at the end
    c = Crawl.open(spark, sf0001)
    cores = spark.sparkContext.defaultParallelism
    bodies = with_bodies(snapshots.snapshot_keys(c.pages).select("url", "page_id"), c.pages)
    for pages in (bodies, page_elements(c.pages)):
        assert pages.rdd.getNumPartitions() >= 4 * cores
    assert f", {4 * cores})" in _plan(listed_products(c))


def test_product_pages_carry_only_what_product_rules_read(spark, sf0001):
    element = fields.shop_containers(Crawl.open(spark, sf0001)).schema["nodes"].dataType.elementType
    assert set(element.names) == {"node_ord", "end_ord", "tag", "classes", "attrs", "text", "bare_text"}


@pytest.fixture
def parses(monkeypatch):
    """For every parse of pages that a plan has: the tags and the fields of the elements that it keeps."""
    seen, mapper = [], html.arrow_mapper
    monkeypatch.setattr(html, "arrow_mapper", lambda names, html_col, keep, *rest, **more: (
        seen.append((keep, more["fields"])), mapper(names, html_col, keep, *rest, **more))[1])
    return seen


def test_prices_are_read_from_the_elements_that_show_them(spark, sf0001, parses):
    history.fetched_prices(Crawl.open(spark, sf0001))
    assert [keep for keep, _ in parses] == [{"section", "script", "div", "span"}]
    assert "b_images" not in fields.shop_containers(Crawl.open(spark, sf0001), rules=fields.PRICE_RULES).columns


def test_listing_pages_carry_only_what_link_rules_read(spark, sf0001, parses):
    listed_products(Crawl.open(spark, sf0001))
    assert parses == [({"a"}, ["tag", "classes", "attrs"])]


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    plan = _plan(jobs.late_fetches(spark, sf0001))
    scan = [line for line in plan.splitlines() if "crawled_pages" in line][0]
    assert "html" not in scan.split("ReadSchema:")[1]
    assert "PushedFilters: [IsNotNull(run_id)" in scan


def test_bodies_that_can_be_ruled_out_are_not_shuffled(spark, sf0001, no_auto_broadcast, monkeypatch):
    monkeypatch.setattr(snapshots, "fits", lambda df, rows: False)  # as with more snapshots than may be broadcast
    c = Crawl.open(spark, sf0001)
    links.snapshots(c)
    for df in (fields.text_fields_a(c), catalog.catalog_union(c)):
        lines = _plan(df).splitlines()
        moved = [at for at, line in enumerate(lines) if "Exchange hashpartitioning(page_id" in line]
        scans = [next(at for at in range(start, len(lines)) if "Scan parquet" in lines[at]) for start in moved]
        below = ["\n".join(lines[start:end + 1]) for start, end in zip(moved, scans) if "html" in lines[end].split("ReadSchema")[-1]]
        assert below and all("_bits" in part and "content-main" in part for part in below)


def test_sifting_loses_no_chosen_row(spark):
    df, chosen = spark.range(200_000).withColumnRenamed("id", "k"), spark.range(0, 200_000, 20).withColumnRenamed("id", "k")
    left = sifted(df, chosen, "k")
    assert left.join(chosen, "k", "left_semi").count() == 10_000
    assert 10_000 <= left.count() < 40_000
    assert sifted(df, chosen.limit(0), "k").count() == 0
