"""Trying saved settings on pages that are already there, before a crawl uses them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.links import first_seen_links, locales, snapshots
from ..sources.settings import settings_check
from ..sources.tables import Crawl

LABELS = ("sex", "category", "country")


def links_under(c: Crawl, setting_id: int, pages: DataFrame) -> DataFrame:
    """``shop, url, sex, category, country`` of the product links that one settings version finds; ``pages`` are all snapshots."""
    tried = c.replacing(shop_settings=c.settings.where(F.col("setting_id") == setting_id))
    tried.stage("snapshots", lambda: pages, write=False)
    country = locales(tried).select("shop", "locale_ord", F.col("alpha3Code").alias("country"))
    return first_seen_links(tried).join(country, ["shop", "locale_ord"]).select("shop", "url", *LABELS)


def settings_dry_run(c: Crawl) -> DataFrame:
    """How the product links of each valid settings version differ from those of the version before it.

    ``change`` is ``gained``, ``lost`` or ``changed``; the last means other
    labels. Each version is followed over the same snapshots.
    """
    valid = settings_check(c.settings).where("valid_json").select("setting_id")
    saved = c.settings.join(valid, "setting_id", "left_semi").select("saved_at", "setting_id").distinct()
    versions = [row.setting_id for row in saved.orderBy("saved_at", "setting_id").collect()]  # one short row a version
    pages = snapshots(c)
    found = [links_under(c, setting_id, pages) for setting_id in versions]

    def compared(setting_id: int | None, old: DataFrame, new: DataFrame) -> DataFrame:
        before, after = (df.select("shop", "url", F.struct(*LABELS).alias(name)) for df, name in ((old, "old"), (new, "new")))
        both = before.join(after, ["shop", "url"], "full").where(~F.col("old").eqNullSafe(F.col("new")))
        change = F.when(F.col("old").isNull(), "gained").when(F.col("new").isNull(), "lost").otherwise("changed")
        pairs = [F.col(side)[name].alias(prefix + name) for name in LABELS for side, prefix in (("old", "old_"), ("new", ""))]
        return both.select(F.lit(setting_id).cast("bigint").alias("setting_id"), "shop", "url", change.alias("change"), *pairs)

    if len(found) < 2:
        nothing = c.spark.createDataFrame([], "shop string, url string, sex string, category string, country string")
        return compared(None, nothing, nothing)
    return reduce(DataFrame.unionByName, map(compared, versions[1:], found, found[1:]))
