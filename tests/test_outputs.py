"""JSON export, key delivery, held versions, and corrections of a published stream. All products are made up."""

import datetime as dt
import json
import os

import pytest
from pyspark.errors import PySparkException

from shop_pages import A_PRODUCT, T0, crawl
from vitrine.schemas import TABLES
from vitrine.sinks import delivery
from vitrine.sinks.exports import read_export, write_export
from vitrine.streaming import corrections
from vitrine.streaming.pages import page_stream

P = "https://www.alpha.example/p/{}.html"
OUTBOX = "topic string, value string, run_id bigint"


def test_export_reads_back_without_loss(spark, tmp_path):
    meta = ("d", "ru", None, "alpha", "b", "u", "t")
    odd = ' İ "q"\\ \n\r\t\u0085\u2028\u2029 😀 '
    images = ("", ["x", "x", None])
    rows = [("1", meta, (odd, "", [], odd, None, "s", "c", [("p", "m", None)], (29.989999771118164, "EUR"), images), 1, "alpha"),
            ("2", meta, (None,) * 10, 1, "alpha"),
            ("3", None, ("n", "c", None, "d", "a", "s", "c", None, (float("inf"), None), None), 1, "alpha")]
    path = os.path.join(tmp_path, "export")
    write_export(spark.createDataFrame(rows, TABLES["stored_products"]), path)
    docs = {r.id: json.loads(r.doc) for r in read_export(spark, path).collect()}
    one = docs["1"]["data"]
    assert (one["name"], one["sizes"], one["price"]["price"]) == (odd, [], 29.989999771118164)
    assert one["images"]["stockImageUrls"] == ["x", "x", None]
    assert one["composition"] == [{"part": "p", "material": "m", "percent": None}]
    assert docs["1"]["_id"] == {"$oid": "1"} and docs["1"]["metaInformation"]["alpha3Code"] is None
    assert set(docs["2"]["data"].values()) == {None} and len(docs["2"]["data"]) == 10
    assert docs["3"]["metaInformation"] is None and docs["3"]["data"]["price"] == {"price": None, "currency": None}
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".txt"))
    assert len(text.splitlines()) == 3


def test_delivery_sends_only_what_is_left(spark, tmp_path):
    record = os.path.join(tmp_path, "record")
    outbox = spark.createDataFrame([("t", str(i), 1) for i in range(5)], OUTBOX)
    delivery.deliver(outbox.where("value < 3"), record, retries=0)
    files = sorted(os.listdir(record))
    delivery.deliver(outbox.where("value < 3"), record, retries=0)
    delivery.deliver(outbox, record, retries=0)
    got = delivery.delivered(spark, record).collect()
    assert sorted((r.topic, r.key, r.value) for r in got) == [("t", None, str(i)) for i in range(5)]
    assert set(files) <= set(os.listdir(record))


def test_delivery_tries_again_and_then_fails(spark, tmp_path, monkeypatch):
    queue, record = os.path.join(tmp_path, "queue"), os.path.join(tmp_path, "record")
    outbox = spark.createDataFrame([("t", str(i), 1) for i in range(20)], OUTBOX)
    append, failures = delivery._append, []

    def breaks_off(df, fmt, options):
        if options["path"] == queue and len(failures) < 3:
            failures.append(1)
            raise PySparkException("the queue is away")
        append(df, fmt, options)

    monkeypatch.setattr(delivery, "_append", breaks_off)
    with pytest.raises(PySparkException):
        delivery.deliver(outbox, record, retries=1, fmt="json", parts=3, path=queue)
    delivery.deliver(outbox, record, retries=1, fmt="json", parts=3, path=queue)
    want = sorted(str(i) for i in range(20))
    assert sorted(r.value for r in spark.read.json(queue).collect()) == want
    assert sorted(r.value for r in delivery.delivered(spark, record).collect()) == want


def test_late_fetches_correct_what_was_published(spark, tmp_path):
    two = A_PRODUCT.replace("</body></html>", "") + A_PRODUCT
    none, hour = "<html></html>", dt.timedelta(hours=1)
    first = [(1, 2, P.format(1), T0, 200, two), (2, 2, P.format(2), T0, 200, A_PRODUCT)]
    late = [(11, 2, P.format(1), T0 - hour, 200, A_PRODUCT.replace("29.99", "5")), (12, 2, P.format(2), T0 + hour, 200, none),
            (13, 2, P.format(3), T0, 200, A_PRODUCT)]
    later = [(21, 2, P.format(3), T0 - hour, 200, A_PRODUCT), (21, 2, P.format(3), T0 - hour, 200, A_PRODUCT)]
    arrivals, store, checkpoint = (os.path.join(tmp_path, n) for n in ("pages", "store", "checkpoint"))
    c = crawl(spark)

    def arrive(rows):
        spark.createDataFrame(rows, TABLES["crawled_pages"]).coalesce(1).write.mode("append").parquet(arrivals)
        corrections.publish_corrected(c, page_stream(spark, arrivals), store, checkpoint).awaitTermination()

    arrive(first)
    since = corrections.last_batch(spark, store)
    arrive(late)
    arrive(later)
    got = {(r.url[-6], r.root_ord): (r.status, r.old_page_id, r.page_id)
           for r in corrections.corrections(spark, store, since).collect()}
    assert got == {("1", 0): ("revised", 1, 11), ("1", 1): ("withdrawn", 1, 11), ("2", 0): ("kept", 2, 2),
                   ("3", 0): ("added", None, 21)}
    held = corrections.published_products(spark, store).collect()
    assert sorted((r.url[-6], r.data.price.price) for r in held) == [
        ("1", 5.0), ("2", 29.989999771118164), ("3", 29.989999771118164)]
    assert sorted(r.value for r in corrections.published_keys(spark, store).collect()) == sorted(r.id for r in held)
