"""Strict JSON, settings with gaps, and streams whose batches bring nothing new."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine.functions.json import strict_json
from vitrine.operators.fields import offer_price, script_sizes
from vitrine.sources import settings
from vitrine.sources.exports import product_scan
from vitrine.sources.tables import Crawl
from vitrine.streaming import corrections
from vitrine.streaming import pages as streams

# Made-up script texts: one JSON value each, and the same with text after it.
WHOLE = ['{"a":1}', '{"a":1,"a":2}', "[1]", ' "x" ', "3", '[{"offers":{"price":"29.99"}}]\n']
BROKEN = ['{"a":1}}', '{"a":1}} junk', '{"a":1},"x":2', "[1]]", "1,2", '{"a":1} junk', '[{"offers":{"price":"29.99"}}]};var a=1;', ""]


def test_only_one_whole_json_value_is_accepted(spark):
    rows = spark.createDataFrame([(t,) for t in WHOLE + BROKEN], "t string").select("t", strict_json(F.col("t")).isNotNull().alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == {t: t in WHOLE for t in WHOLE + BROKEN}


def test_offer_price_needs_a_whole_array_and_a_bare_number(spark):
    texts = ['[{"offers":{"price":"29.50"}}]', '[{"offers":{"price":"29.50"}}]};var a=1;', '[{"offers":{"price":"29.50\\n"}}]']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(strict_json(F.col("t")).alias("v"))
    assert [r[0] for r in rows.select(offer_price(F.col("v"))[0]).collect()] == [29.5, 0.0, 0.0]


def saved(spark, body):
    return spark.createDataFrame([(1, dt.datetime(2026, 9, 1), body)], "setting_id long, saved_at timestamp, body string")


def test_the_last_value_of_a_repeated_key_counts(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")  # as in a session that the library didn't build
    body = '{"scraperConfig":{"locales":{"a":[{"baseURL":"x","baseURL":"y"}]},"shops":{"a":{"profile":"B","profile":"A"}}}}'
    assert [(r.baseURL, r.profile) for r in settings.locale_table(saved(spark, body)).collect()] == [("y", "A")]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    script = '[{"offers":{"price":"1","price":"29.50","priceCurrency":"EUR"}}]'
    offer = spark.createDataFrame([(script,)], "t string").select(strict_json(F.col("t")).alias("v")).select(*offer_price(F.col("v"))).first()
    assert tuple(offer) == (29.5, "EUR")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    page = """'sizes':[{"name":"S","name":"M"}]"""
    assert spark.createDataFrame([(page,)], "t string").select(script_sizes(F.col("t"))).first()[0] == ["M"]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    line = '{"_id":{"$oid":"1"},"data":{"name":"a","name":"b"}}'
    found = product_scan(spark.createDataFrame([(1, line)], "line_no long, doc string")).first()
    assert (found.ok, found.name) == (True, "b")


def test_settings_with_a_null_list_keep_their_other_counts(spark):
    body = '{"scraperConfig":{"locales":{"a":null,"b":[{"baseURL":"x"}]},"shops":{}}}'
    row = settings.settings_check(saved(spark, body)).first()
    assert (row.valid_json, row.n_shops, row.n_locales, row.empty_shops, row.empty_stems) == (True, 2, 1, 1, 1)


def test_text_after_the_settings_fails_the_job(spark):
    with pytest.raises(Exception, match="not valid JSON"):
        settings.locale_table(saved(spark, '{"scraperConfig":{"locales":{}}}}')).collect()


def test_publishing_does_not_depend_on_how_files_arrive(spark, sf0001, tmp_path):
    """The last files bring no new product at all."""
    pages = spark.read.parquet(f"{sf0001}/crawled_pages.parquet")
    pages.repartitionByRange(3, "fetched_at", "page_id").write.parquet(str(tmp_path / "pages"))

    def published(name, files_per_batch):
        stream = streams.page_stream(spark, str(tmp_path / "pages"), files_per_batch=files_per_batch)
        corrections.publish_corrected(Crawl.open(spark, sf0001), stream, str(tmp_path / name), str(tmp_path / f"{name}-checkpoint")).awaitTermination()
        return sorted(corrections.published_messages(spark, str(tmp_path / name)).collect())

    at_once = published("at-once", None)
    assert at_once and published("one-by-one", 1) == at_once
