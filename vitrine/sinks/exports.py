"""The product store as a JSON export: one document per line, readable without loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Line breaks to some readers that JSON allows inside a string.
LINE_BREAKS = ("\u0085", "\u2028", "\u2029")


def document(id: Column, meta: Column, data: Column) -> Column:
    """A product as one line of extended JSON; a price that is not finite becomes null."""
    price = data["price"]["price"]
    finite = F.when(~F.isnan(price) & (F.abs(price) != float("inf")), price)
    clean = F.when(data["price"].isNotNull(), data.withField("price.price", finite)).otherwise(data)
    doc = F.to_json(F.struct(F.struct(id.alias("$oid")).alias("_id"), meta.alias("metaInformation"), clean.alias("data")),
                    {"ignoreNullFields": "false"})
    for char in LINE_BREAKS:
        doc = F.replace(doc, F.lit(char), F.lit(f"\\u{ord(char):04x}"))
    return doc


def write_export(stored: DataFrame, path: str) -> None:
    """Write a text file per task with one document per stored product."""
    stored.select(document(F.col("id"), F.col("metaInformation"), F.col("data"))).write.text(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """``(id, doc)`` of every line of an export."""
    lines = spark.read.text(path)
    return lines.select(F.from_json("value", "_id struct<`$oid`: string>")["_id"]["$oid"].alias("id"),
                        F.col("value").alias("doc"))
