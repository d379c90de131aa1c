"""Strict JSON checks as column expressions over Spark's VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def accept_repeated_keys() -> None:
    """Have the active session keep the last value of a key that an object repeats, instead of refusing the object.

    JSON allows such objects, and Spark reads this setting when it plans a query.
    """
    session = SparkSession.getActiveSession()
    if session is not None and session.conf.get(REPEATED_KEYS, None) != "true":
        session.conf.set(REPEATED_KEYS, "true")


def strict_json(text: Column) -> Column:
    """A variant holding ``text`` under key ``v``, NULL unless ``text`` is one JSON value.

    ``try_parse_json`` ignores text after a value. So the text has to parse
    both as an object's value and as a list's element: whatever closes or
    continues one of them breaks the other. Single quotes, NaN and trailing
    commas are already rejected. Of a repeated key the last value counts.
    """
    accept_repeated_keys()
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("\n]"))).isNotNull()
    return F.when(alone, F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("\n}"))))


def at(v: Column, path: str) -> Column:
    """The variant at ``path`` below the wrapped value, NULL when missing."""
    return F.try_variant_get(v, "$.v" + path, "variant")


def kind(v: Column, path: str = "") -> Column:
    """JSON type name of the value at ``path``: STRING, OBJECT<...>, ARRAY<...>, BIGINT..."""
    return F.schema_of_variant(at(v, path))


def string_at(v: Column, path: str) -> Column:
    """String at ``path`` when it is a JSON string, else NULL."""
    return F.when(kind(v, path) == "STRING", F.try_variant_get(v, "$.v" + path, "string"))


def is_number(type_name: Column) -> Column:
    return type_name.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)")
