"""Crawler settings: the locale dimension, shop profiles and settings checks.

Settings are JSON documents saved over time. Jobs use the latest one; every
saved version can be checked before a run relies on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J

LOCALE_KEYS = (
    "baseURL", "alpha3Code", "localeLCID", "maleTranslation", "femaleTranslation", "kidsTranslation",
)
STEM_KEYS = ("maleTranslation", "femaleTranslation", "kidsTranslation")
_LOCALES = "map<string,array<map<string,string>>>"
_SHOPS = "map<string,map<string,string>>"


def latest_settings(settings: DataFrame) -> DataFrame:
    """The one settings row with the greatest ``saved_at`` (ties: greatest id)."""
    pick = settings.agg(F.max(F.struct("saved_at", "setting_id", "body")).alias("s"))
    return pick.select("s.setting_id", "s.saved_at", "s.body").where(F.col("setting_id").isNotNull())


def _parsed(body: Column, strict: bool) -> Column:
    parsed = J.strict_json(body)
    return F.coalesce(parsed, F.raise_error(F.lit("the latest crawler settings are not valid JSON")).cast("variant")) if strict else parsed


def key_ci(m: Column, key: str) -> Column:
    """Value of ``key`` in a string map, matching the key case-insensitively."""
    hits = F.filter(F.map_entries(m), lambda e: F.lower(e["key"]) == F.lit(key.lower()))
    return F.get(hits, 0)["value"]


def locale_table(settings: DataFrame) -> DataFrame:
    """One row per shop and configured locale of the latest settings, in list order.

    A body that is not valid JSON fails the job. Keys inside a locale object
    match case-insensitively and a missing key gives ''. ``profile`` and
    ``domain`` come from ``scraperConfig.shops``, NULL when the shop is absent.
    """
    doc = latest_settings(settings).select(_parsed(F.col("body"), strict=True).alias("v"))
    cfg = doc.select(
        F.variant_get("v", "$.v.scraperConfig.locales", _LOCALES).alias("locales"),
        F.try_variant_get("v", "$.v.scraperConfig.shops", _SHOPS).alias("shops"),
    )
    per_shop = cfg.select(F.explode("locales").alias("shop", "list"), "shops")
    rows = per_shop.select(
        "shop", "shops", F.posexplode("list").alias("locale_ord", "loc")
    )
    shop_cfg = F.try_element_at(F.col("shops"), F.col("shop"))
    return rows.select(
        "shop",
        F.col("locale_ord").cast("int").alias("locale_ord"),
        key_ci(shop_cfg, "profile").alias("profile"),
        key_ci(shop_cfg, "domain").alias("domain"),
        *[F.coalesce(key_ci(F.col("loc"), k), F.lit("")).alias(k) for k in LOCALE_KEYS],
    )


def shop_table(settings: DataFrame) -> DataFrame:
    """``(shop, profile, domain)`` for every shop in ``scraperConfig.shops`` of the latest settings."""
    doc = latest_settings(settings).select(_parsed(F.col("body"), strict=True).alias("v"))
    shops = doc.select(F.explode(F.try_variant_get("v", "$.v.scraperConfig.shops", _SHOPS)).alias("shop", "cfg"))
    return shops.select(
        "shop", key_ci(F.col("cfg"), "profile").alias("profile"), key_ci(F.col("cfg"), "domain").alias("domain")
    )


def topic(settings: DataFrame) -> DataFrame:
    """One row ``(topic)``: the key topic named in the latest settings."""
    doc = latest_settings(settings).select(_parsed(F.col("body"), strict=True).alias("v"))
    return doc.select(F.try_variant_get("v", "$.v.kafkaConfig.topic", "string").alias("topic"))


def retry_max(settings: DataFrame) -> int:
    """How often the latest settings allow a failed delivery to be tried again; 0 where they don't say."""
    doc = latest_settings(settings).select(_parsed(F.col("body"), strict=True).alias("v"))
    row = doc.select(F.try_variant_get("v", "$.v.kafkaConfig.retryMax", "int").alias("n")).first()
    return row.n if row and row.n else 0


def settings_check(settings: DataFrame) -> DataFrame:
    """One row per saved settings version with its validity and gaps.

    ``empty_stems`` counts locale objects with a missing or empty audience
    stem: such a stem is contained in every menu label and flags them all.
    """
    v = _parsed(F.col("body"), strict=False)
    base = settings.select("setting_id", v.alias("v"))
    locales = F.try_variant_get("v", "$.v.scraperConfig.locales", _LOCALES)
    shops = F.try_variant_get("v", "$.v.scraperConfig.shops", _SHOPS)
    none = F.array().cast("array<map<string,string>>")
    lists = F.transform(F.coalesce(F.map_values(locales), F.array().cast("array<array<map<string,string>>>")),
                        lambda found: F.coalesce(found, none))
    names = F.coalesce(F.map_keys(locales), F.array().cast("array<string>"))
    objs = F.flatten(lists)

    def empty_stem(m):
        return F.exists(
            F.array(*[F.coalesce(key_ci(m, k), F.lit("")) for k in STEM_KEYS]), lambda s: s == ""
        )

    valid = F.col("v").isNotNull()

    def count(c: Column) -> Column:
        return F.when(valid, F.coalesce(c, F.lit(0))).otherwise(F.lit(0)).cast("int")

    return base.select(
        "setting_id",
        valid.alias("valid_json"),
        count(F.size(names)).alias("n_shops"),
        count(F.size(objs)).alias("n_locales"),
        count(F.size(F.filter(lists, lambda l: F.size(l) == 0))).alias("empty_shops"),
        count(F.size(F.filter(objs, empty_stem))).alias("empty_stems"),
        count(
            F.size(F.filter(names, lambda s: ~F.coalesce(F.map_contains_key(shops, s), F.lit(False))))
        ).alias("no_profile"),
    )
