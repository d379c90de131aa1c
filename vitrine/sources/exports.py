"""The product store's JSON export, read back into typed rows.

Each line is one product in extended JSON. A bad line is kept as a row
with an error message instead of failing the job, so an export can be
checked and reconciled at any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J

# (output column, path in the document, expected kind)
FIELDS = (
    ("id", "._id['$oid']", "string"),
    ("url", ".metaInformation.url", "string"),
    ("shop_name", ".metaInformation.shopName", "string"),
    ("name", ".data.name", "string"),
    ("sizes", ".data.sizes", "strings"),
    ("price", ".data.price.price", "number"),
    ("currency", ".data.price.currency", "string"),
)


def _type_ok(kind: Column, expected: str) -> Column:
    if expected == "string":
        good = kind.isin("STRING", "VOID")
    elif expected == "strings":
        good = kind.isin("ARRAY<STRING>", "ARRAY<VOID>", "VOID")
    else:
        good = J.is_number(kind) | (kind == "VOID")
    return kind.isNull() | good


def _value(v: Column, path: str, expected: str) -> Column:
    target = {"string": "string", "strings": "array<string>", "number": "double"}[expected]
    return F.try_variant_get(v, "$.v" + path, target)


def product_scan(exports: DataFrame) -> DataFrame:
    """One row per export line: decoded fields, or ``ok`` false with an error."""
    return decoded_lines(exports).drop("inserted")


def decoded_lines(exports: DataFrame) -> DataFrame:
    """:func:`product_scan` with ``inserted``, the line's insert date as text."""
    v = J.strict_json(F.col("doc"))
    parsed = exports.select("line_no", v.alias("v"))
    is_object = J.kind(F.col("v")).startswith("OBJECT")
    problems = [
        F.when(~_type_ok(J.kind(F.col("v"), path), kind), F.lit(f"{name}: not a {kind.rstrip('s')}"
                                                                   + (" array" if kind == "strings" else "")))
        for name, path, kind in FIELDS
    ]
    error = (F.when(F.col("v").isNull(), F.lit("not one complete JSON value"))
             .when(~is_object, F.lit("not a JSON object"))
             .otherwise(F.concat_ws("; ", *problems)))
    checked = parsed.select("line_no", "v", error.alias("error"))
    ok = F.col("error") == ""
    return checked.select(
        "line_no",
        ok.alias("ok"),
        F.when(~ok, F.col("error")).alias("error"),
        *[F.when(ok, _value(F.col("v"), path, kind)).alias(name) for name, path, kind in FIELDS],
        F.when(ok, J.string_at(F.col("v"), ".metaInformation.insertDate")).alias("inserted"),
    )
