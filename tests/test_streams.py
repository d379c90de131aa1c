"""Streams restarted from their checkpoints end as the batch jobs do (made-up fetches)."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shop_pages import A_PRODUCT, T0, crawl, pages
from vitrine.operators.catalog import product_ids
from vitrine.operators.links import product_page_join
from vitrine.streaming.corrections import publish_corrected, published_messages, published_urls
from vitrine.streaming.pages import ingest_pages, page_stream, read_ingested, read_new_products, read_progress, run_progress, track_new_products

SCHEMA = pa.schema([("page_id", pa.int64()), ("run_id", pa.int64()), ("url", pa.string()),
                    ("fetched_at", pa.timestamp("us", tz="UTC")), ("http_status", pa.int32()),
                    ("html", pa.string())])


def _drop(folder, name, rows):
    """Write ``rows`` as one new Parquet file: one arrival in the page stream."""
    cols = list(zip(*rows))
    pq.write_table(pa.table([list(c) for c in cols], schema=SCHEMA), folder / f"{name}.parquet")


def test_page_ingest_restart_keeps_each_fetch_once(spark, tmp_path):
    src, out, ck = tmp_path / "in", tmp_path / "out", tmp_path / "ck"
    src.mkdir()
    rows = pages()
    late = (200, None, "https://www.alpha.example/p/9.html", T0 - dt.timedelta(days=20), 200, "<html></html>")
    _drop(src, "a", rows[:6])
    ingest_pages(page_stream(spark, str(src)), str(out), str(ck)).awaitTermination()
    _drop(src, "b", rows[6:] + [rows[0], late])
    ingest_pages(page_stream(spark, str(src)), str(out), str(ck)).awaitTermination()
    got = read_ingested(spark, str(out))
    ids = sorted(r.page_id for r in got.collect())
    assert ids == sorted({r[0] for r in rows} | {200})
    day = got.where(F.col("page_id") == 200).select(F.col("fetch_date").cast("string")).first()[0]
    assert day == (T0 - dt.timedelta(days=20)).date().isoformat()


def _as_folder(folder, *arrivals):
    """A page table that is a folder of several files, as Spark writes it."""
    table = folder / "crawled_pages.parquet"
    table.mkdir(parents=True)
    for number, rows in enumerate(arrivals):
        _drop(table, f"part-{number}", rows)
    _drop(folder, "other_pages", [(999, *arrivals[0][0][1:])])
    return str(folder)


def test_page_ingest_reads_a_table_of_several_files(spark, tmp_path):
    src = _as_folder(tmp_path / "in", pages()[:6], pages()[6:])
    out = str(tmp_path / "out")
    ingest_pages(page_stream(spark, src, "crawled_pages.parquet"), out, str(tmp_path / "ck")).awaitTermination()
    assert sorted(r.page_id for r in read_ingested(spark, out).collect()) == sorted({r[0] for r in pages()})


def test_new_products_stream_matches_batch_join(spark, tmp_path):
    src, out, ck = tmp_path / "in", tmp_path / "out", tmp_path / "ck"
    src.mkdir()
    c = crawl(spark)
    rows = pages()
    later = [r for r in rows if r[0] in (100, 101)]
    rest = [r for r in rows if r[0] not in (100, 101)]
    _drop(src, "a", later)
    track_new_products(c, page_stream(spark, str(src)), str(out), str(ck)).awaitTermination()
    _drop(src, "b", rest)
    track_new_products(c, page_stream(spark, str(src)), str(out), str(ck)).awaitTermination()
    got = {(r.shop, r.url, r.page_id) for r in read_new_products(spark, str(out)).collect()}
    want = {(r.shop, r.url, r.page_id) for r in product_page_join(c).where("found").collect()}
    assert got == want and ("alpha", "https://www.alpha.example/p/1.html", 5) in got


def test_new_products_stream_reads_a_table_of_several_files(spark, tmp_path):
    src, c = _as_folder(tmp_path / "in", pages()[:6], pages()[6:]), crawl(spark)
    out = str(tmp_path / "out")
    track_new_products(c, page_stream(spark, src, "crawled_pages.parquet"), out, str(tmp_path / "ck")).awaitTermination()
    got = {(r.shop, r.url, r.page_id) for r in read_new_products(spark, out).collect()}
    assert got and got == {(r.shop, r.url, r.page_id) for r in product_page_join(c).where("found").collect()}


def test_run_progress_reads_a_table_of_several_files(spark, tmp_path):
    src = _as_folder(tmp_path / "in", pages()[:6], pages()[6:])
    out = str(tmp_path / "out")
    run_progress(crawl(spark), page_stream(spark, src, "crawled_pages.parquet"), out, str(tmp_path / "ck")).awaitTermination()
    assert sum(r.fetches for r in read_progress(spark, out).collect()) == len({r[0] for r in pages() if r[1] is not None})


def test_publish_replayed_batch_adds_nothing(spark, tmp_path):
    src, store, ck = tmp_path / "in", tmp_path / "store", tmp_path / "ck"
    src.mkdir()
    c = crawl(spark)
    _drop(src, "a", pages())
    publish_corrected(c, page_stream(spark, str(src)), str(store), str(ck)).awaitTermination()
    first = sorted(tuple(r) for r in published_messages(spark, str(store)).collect())
    # forget that the last batch committed, so the restart runs it again under the same id
    commits = sorted((p for p in (ck / "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    commits[-1].unlink()
    crc = ck / "commits" / f".{commits[-1].name}.crc"
    if crc.exists():
        crc.unlink()
    publish_corrected(c, page_stream(spark, str(src)), str(store), str(ck)).awaitTermination()
    again = sorted(tuple(r) for r in published_messages(spark, str(store)).collect())
    assert again == first
    want = sorted((r.url, r.root_ord, r.id) for r in product_ids(c).collect())
    assert [(u, o, v) for u, o, _, v in again] == want
    ledger = published_urls(spark, str(store)).collect()
    assert len(ledger) == len({r.url for r in ledger}) == len({u for u, _, _, _ in again})


def test_an_earlier_fetch_in_a_later_batch_gives_what_one_batch_gives(spark, tmp_path):
    hour, url = dt.timedelta(hours=1), "https://www.alpha.example/p/{}.html"
    first = [(1, 2, url.format(1), T0, 200, A_PRODUCT), (2, 2, url.format(2), T0, 200, A_PRODUCT), (3, 2, url.format(3), T0, 200, "<html></html>")]
    earlier = [(11, 2, url.format(1), T0 - hour, 200, "<html></html>"), (12, 2, url.format(2), T0 - hour, 200, A_PRODUCT + A_PRODUCT),
               (13, 2, url.format(3), T0 - hour, 200, A_PRODUCT)]

    def published(name, *arrivals):
        src, store, ck = (tmp_path / f"{name}-{part}" for part in ("in", "store", "ck"))
        src.mkdir()
        for number, rows in enumerate(arrivals):
            _drop(src, str(number), rows)
            publish_corrected(crawl(spark), page_stream(spark, str(src)), str(store), str(ck)).awaitTermination()
        return (sorted(map(tuple, published_messages(spark, str(store)).collect())),
                sorted(map(tuple, published_urls(spark, str(store)).collect())))

    together = published("together", first + earlier)
    assert {message[0][-6] for message in together[0]} == {"2", "3"} and [row[0][-6] for row in together[1]] == ["2", "3"]
    assert published("late", first, earlier) == together == published("in-order", earlier, first)
