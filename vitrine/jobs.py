"""Every catalogue job as a function of ``(spark, folder)``.

``folder`` holds the input tables as ``<name>.parquet``. Jobs that write
(store, outbox, ledger, streams) write below a new folder under the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import catalog, elements, fetch_plan as plan, fields, history, links, listings, menus, snapshots, store
from .operators import images, learned, matches, page_history, versions
from .plans import backfill, crawl, dry_run
from .session import fresh_dir
from .sinks import delivery, merge
from .sinks import exports as export_files
from .sinks import store as sink
from .sources import exports, settings
from .sources.tables import Crawl
from .streaming import alarms, corrections
from .streaming import pages as streams


def _c(spark: SparkSession, folder: str) -> Crawl:
    return Crawl.open(spark, folder)


# -- settings and fetch history ---------------------------------------------------

def locale_table(spark, folder):
    return settings.locale_table(_c(spark, folder).settings)


def settings_check(spark, folder):
    return settings.settings_check(_c(spark, folder).settings)


def page_snapshots(spark, folder):
    return snapshots.page_snapshots(_c(spark, folder).pages)


def refetch_list(spark, folder):
    return snapshots.refetch_list(_c(spark, folder).pages)


def page_fetch_stats(spark, folder):
    return snapshots.page_fetch_stats(_c(spark, folder).pages)


def late_fetches(spark, folder):
    c = _c(spark, folder)
    return snapshots.late_fetches(c.pages, c.runs)


def run_durations(spark, folder):
    c = _c(spark, folder)
    return snapshots.run_durations(c.pages, settings.shop_table(c.settings))


def page_elements(spark, folder):
    return elements.page_elements(_c(spark, folder).pages)


# -- links and menus ------------------------------------------------------------------

def allowed_links(spark, folder):
    return links.allowed_links(_c(spark, folder))


def resolve_links(spark, folder):
    return links.resolve_links(_c(spark, folder))


def seed_join(spark, folder):
    return links.seed_join(_c(spark, folder))


def category_links(spark, folder):
    return links.category_links(_c(spark, folder))


def audience_flag(spark, folder):
    f = menus.audience_flag(_c(spark, folder))
    return f.select("shop", "locale_ord", "link_ord", "tested", "audience")


def menu_context_a(spark, folder):
    return menus.menu_context_a(_c(spark, folder))


def menu_context_b(spark, folder):
    return menus.menu_context_b(_c(spark, folder))


def menu_heading(spark, folder):
    return menus.menu_heading(_c(spark, folder))


def listing_urls(spark, folder):
    return links.listing_urls(_c(spark, folder))


def listing_join(spark, folder):
    return links.listing_join(_c(spark, folder))


def product_links(spark, folder):
    return links.product_links(_c(spark, folder))


def first_seen_links(spark, folder):
    return links.first_seen_links(_c(spark, folder))


def unvisited_links(spark, folder):
    return links.unvisited_links(_c(spark, folder))


def product_page_join(spark, folder):
    return links.product_page_join(_c(spark, folder))


def listing_presence(spark, folder):
    return listings.listing_presence(_c(spark, folder))


def fetch_plan(spark, folder):
    return plan.fetch_plan(_c(spark, folder))


# -- products ---------------------------------------------------------------------

def product_roots(spark, folder):
    return fields.product_roots(_c(spark, folder))


def text_fields_a(spark, folder):
    return fields.text_fields_a(_c(spark, folder))


def text_fields_b(spark, folder):
    return fields.text_fields_b(_c(spark, folder))


def offer_prices(spark, folder):
    return fields.offer_prices(_c(spark, folder))


def display_prices(spark, folder):
    return fields.display_prices(_c(spark, folder))


def gallery_images(spark, folder):
    return fields.gallery_images(_c(spark, folder))


def script_images(spark, folder):
    return fields.script_images_view(_c(spark, folder))


def element_sizes(spark, folder):
    return fields.element_sizes(_c(spark, folder))


def script_sizes(spark, folder):
    return fields.script_sizes_view(_c(spark, folder))


def composition_rows(spark, folder):
    return fields.composition_rows(_c(spark, folder))


def distinct_composition(spark, folder):
    return fields.distinct_composition(_c(spark, folder))


def provenance(spark, folder):
    return catalog.provenance(_c(spark, folder))


def product_ids(spark, folder):
    return catalog.product_ids(_c(spark, folder))


def product_record(spark, folder):
    """New products of the current run in the nested stored-product schema, with partition columns."""
    return catalog.product_records(_c(spark, folder))


def catalog_a(spark, folder):
    return catalog.catalog(_c(spark, folder), "A")


def catalog_b(spark, folder):
    return catalog.catalog(_c(spark, folder), "B")


def catalog_union(spark, folder):
    return catalog.catalog_union(_c(spark, folder))


def crawl_coverage(spark, folder):
    return catalog.crawl_coverage(_c(spark, folder))


def catalog_run(spark, folder):
    return crawl.catalog_run(_c(spark, folder), fresh_dir(spark, "catalog-run"))


def crawl_backfill(spark, folder):
    """Make all logged runs again into a new store."""
    return backfill.backfill(_c(spark, folder), fresh_dir(spark, "backfill"))


def price_history(spark, folder):
    return history.price_history(_c(spark, folder))


def delisted_products(spark, folder):
    return history.delisted_products(_c(spark, folder))


def catalog_history(spark, folder):
    return page_history.catalog_history(_c(spark, folder))


def settings_dry_run(spark, folder):
    return dry_run.settings_dry_run(_c(spark, folder))


def learned_fields(spark, folder):
    return learned.learned_fields(_c(spark, folder))


def shop_matches(spark, folder):
    return matches.shop_matches(_c(spark, folder))


# -- store, export and ledger -----------------------------------------------------------

def normalize_text(spark, folder):
    return store.normalize_text(_c(spark, folder).stored)


def new_products_per_run(spark, folder):
    return store.new_products_per_run(_c(spark, folder).stored)


def store_dedup(spark, folder):
    return store.store_dedup(_c(spark, folder).stored)


def ledger_compaction(spark, folder):
    return store.ledger_compaction(_c(spark, folder).visited)


def ledger_store_gaps(spark, folder):
    c = _c(spark, folder)
    return store.ledger_store_gaps(c.visited, c.stored)


def runs_to_replay(spark, folder):
    c = _c(spark, folder)
    return store.runs_to_replay(c.runs, c.pages, c.stored, c.visited)


def stored_field_quality(spark, folder):
    return store.stored_field_quality(_c(spark, folder).stored)


def category_price_stats(spark, folder):
    return store.category_price_stats(_c(spark, folder).stored)


def product_scan(spark, folder):
    return exports.product_scan(_c(spark, folder).exports)


def export_reconcile(spark, folder):
    c = _c(spark, folder)
    return store.export_reconcile(c.exports, c.stored)


def product_append(spark, folder):
    """Write the stored products as a store partitioned by run and shop, and read them back."""
    c = _c(spark, folder)
    path = sink.store_paths(fresh_dir(spark, "store"))["products"]
    sink.write_products(c.stored, path)
    return sink.append_view(sink.read_products(spark, path))


def key_outbox(spark, folder):
    """Store the products, then write one key message per stored product."""
    c = _c(spark, folder)
    paths = sink.publish(spark, c.stored, fresh_dir(spark, "store"), settings.topic(c.settings).scalar())
    return sink.read_outbox(spark, paths["outbox"])


def visited_ledger(spark, folder):
    """Store, publish, then record the stored URLs per run."""
    c = _c(spark, folder)
    paths = sink.publish(spark, c.stored, fresh_dir(spark, "store"), settings.topic(c.settings).scalar())
    return sink.read_ledger(spark, paths["ledger"]).select("url", "run_id")


def product_upsert(spark, folder):
    """Merge the export into a store holding the stored products."""
    c = _c(spark, folder)
    path = sink.store_paths(fresh_dir(spark, "store"))["products"]
    sink.write_products(c.stored, path)
    return merge.upsert_view(merge.upsert_into_store(spark, path, c.exports))


def cutout_list(spark, folder):
    return images.cutout_list(_c(spark, folder).stored)


def store_versions(spark, folder):
    return versions.store_versions(_c(spark, folder))


def store_export(spark, folder):
    """Write the stored products as a JSON export and read its lines back."""
    path = fresh_dir(spark, "export")
    export_files.write_export(_c(spark, folder).stored, path)
    return export_files.read_export(spark, path)


def key_delivery(spark, folder):
    """Deliver the keys of the stored products to a new table."""
    c = _c(spark, folder)
    record = fresh_dir(spark, "delivery")
    outbox = sink.outbox_rows(c.stored, settings.topic(c.settings).scalar())
    delivery.deliver(outbox, record, settings.retry_max(c.settings))
    return delivery.delivered(spark, record)


# -- streams --------------------------------------------------------------------------------

def _page_stream(spark, folder: str):
    return streams.page_stream(spark, folder, "crawled_pages.parquet")


def stream_page_ingest(spark, folder):
    base = fresh_dir(spark, "page-ingest")
    q = streams.ingest_pages(_page_stream(spark, folder), f"{base}/pages", f"{base}/_checkpoint")
    q.awaitTermination()
    return streams.read_ingested(spark, f"{base}/pages")


def stream_new_products(spark, folder):
    c = _c(spark, folder)
    base = fresh_dir(spark, "new-products")
    q = streams.track_new_products(c, _page_stream(spark, folder),
                                   f"{base}/links", f"{base}/_checkpoint")
    q.awaitTermination()
    return streams.read_new_products(spark, f"{base}/links")


def stream_publish(spark, folder):
    """Publish the products of new links as their pages arrive, and list the messages of those that hold."""
    base = fresh_dir(spark, "publish")
    corrections.publish_corrected(_c(spark, folder), _page_stream(spark, folder), f"{base}/store",
                                  f"{base}/_checkpoint").awaitTermination()
    return corrections.published_messages(spark, f"{base}/store")


def stream_publish_late(spark, folder):
    """Publish from the crawled pages, then go on with the late ones, and report what those changed."""
    c = _c(spark, folder)
    base = fresh_dir(spark, "publish-late")
    store_dir, checkpoint = f"{base}/store", f"{base}/_checkpoint"
    corrections.publish_corrected(c, _page_stream(spark, folder), store_dir, checkpoint).awaitTermination()
    before = corrections.last_batch(spark, store_dir)
    both = streams.page_stream(spark, folder, "{crawled,late}_pages.parquet")
    corrections.publish_corrected(c, both, store_dir, checkpoint).awaitTermination()
    return corrections.corrections(spark, store_dir, before)


def stream_run_progress(spark, folder):
    c = _c(spark, folder)
    base = fresh_dir(spark, "run-progress")
    q = streams.run_progress(c, _page_stream(spark, folder),
                             f"{base}/progress", f"{base}/_checkpoint")
    q.awaitTermination()
    return streams.read_progress(spark, f"{base}/progress")


def shop_alarms(spark, folder):
    """Watch the crawled pages, then go on with the late ones, and list the alarms over both."""
    c = _c(spark, folder)
    base = fresh_dir(spark, "shop-alarms")
    for pattern in ("crawled_pages.parquet", "{crawled,late}_pages.parquet"):
        pages = streams.page_stream(spark, folder, pattern)
        alarms.watch(c, pages, f"{base}/fetches", f"{base}/_checkpoint").awaitTermination()
    return alarms.read_alarms(c, f"{base}/fetches")
