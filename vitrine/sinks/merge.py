"""Merging the JSON export back into the product store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..schemas import DATA, META
from ..sources.exports import product_scan
from .store import add_products, read_products


def export_products(exports: DataFrame) -> DataFrame:
    """Decodable export lines as store rows, one per id (smallest line number wins).

    The first decodable line is chosen inside the aggregation and filtered
    on its result, so the JSON parse is not inlined into a pushed-down filter.
    """
    scan = product_scan(exports)
    g = scan.groupBy("id").agg(F.min(F.when(F.col("ok"), F.col("line_no"))).alias("line_no"))
    first = g.where(F.when(F.col("id").isNotNull(), F.col("line_no")).isNotNull())
    lines = exports.join(first, "line_no", "inner")
    v = J.strict_json(F.col("doc"))
    doc = lines.select("id", v.alias("v"))
    return doc.select(
        "id",
        F.try_variant_get("v", "$.v.metaInformation", META).alias("metaInformation"),
        F.try_variant_get("v", "$.v.data", DATA).alias("data"),
        F.lit(None).cast("bigint").alias("run_id"),
        F.try_variant_get("v", "$.v.metaInformation.shopName", "string").alias("shop"),
    )


def merge_exports(store: DataFrame, exports: DataFrame) -> DataFrame:
    """Store rows unchanged plus export products whose id the store lacks.

    Applying it to its own result adds nothing, so the merge is idempotent.
    """
    incoming = export_products(exports)
    new = incoming.join(store.select("id"), "id", "left_anti")
    return store.unionByName(new)


def upsert_into_store(spark, store_path: str, exports: DataFrame) -> DataFrame:
    """Append export products missing from the store at ``store_path``; return the merged store.

    Inserted rows carry no run (``run_id`` NULL); store rows are never
    rewritten, so a second call appends nothing.
    """
    store = read_products(spark, store_path)
    new = export_products(exports).join(store.select("id"), "id", "left_anti")
    add_products(new, store_path)
    return read_products(spark, store_path)


def upsert_view(merged: DataFrame) -> DataFrame:
    return merged.select(
        "id",
        F.when(F.col("run_id").isNull(), F.lit("export")).otherwise(F.lit("store")).alias("source"),
        F.col("metaInformation.url").alias("url"),
        F.when(F.col("run_id").isNull(), F.col("metaInformation.shopName")).otherwise(F.col("shop")).alias("shop"),
        F.col("data.name").alias("name"),
    )
