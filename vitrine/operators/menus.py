"""Menu context: which audience and category each menu link belongs to.

The crawler walks a menu top to bottom and remembers the last audience and
category label it saw. Over a table that memory is a running ``last``
value in a window per locale menu, ordered by link position. Menus are
bounded by the size of one page, so each window partition is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import Crawl
from .links import category_links, locales

_STEMS = ("maleTranslation", "femaleTranslation", "kidsTranslation")


def profile_rows(c: Crawl, cat: DataFrame, profile: str) -> DataFrame:
    prof = locales(c).select("shop", "locale_ord", "profile")
    return cat.join(prof, ["shop", "locale_ord"], "inner").where(F.col("profile") == profile).drop("profile")


def audience_flag(c: Crawl, cat: DataFrame | None = None) -> DataFrame:
    """Flags menu rows whose tested text contains one of the locale's audience stems.

    The tested text is the label for layout A and the heading for layout B.
    The match is a plain, case-sensitive substring test, so an empty stem
    flags every row of its locale.
    """
    cat = category_links(c) if cat is None else cat
    loc = locales(c).select("shop", "locale_ord", "profile", *_STEMS)
    j = cat.join(loc, ["shop", "locale_ord"], "inner")
    tested = F.when(F.col("profile") == "A", F.col("label")).otherwise(F.col("heading"))
    stems = F.array(*[F.col(s) for s in _STEMS])
    return j.select(
        *c.scope, "shop", "locale_ord", "link_ord", "url", "label", "heading", "profile",
        tested.alias("tested"),
        F.exists(stems, lambda s: tested.contains(s)).alias("audience"),
    )


def _menu_window(c: Crawl):
    return (Window.partitionBy(*c.scope, "shop", "locale_ord").orderBy("link_ord")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def menu_context_a(c: Crawl, cat: DataFrame | None = None) -> DataFrame:
    """Layout A: an audience label sets ``sex``, any other label sets ``category``; both carry forward."""
    f = audience_flag(c, cat).where(F.col("profile") == "A")
    w = _menu_window(c)
    sex = F.last(F.when(F.col("audience"), F.col("label")), ignorenulls=True).over(w)
    cat_ = F.last(F.when(~F.col("audience"), F.col("label")), ignorenulls=True).over(w)
    return f.select(*c.scope, "shop", "locale_ord", "link_ord", "url",
                    F.coalesce(sex, F.lit("")).alias("sex"),
                    F.coalesce(cat_, F.lit("")).alias("category"))


def menu_context_b(c: Crawl, cat: DataFrame | None = None) -> DataFrame:
    """Layout B: under an audience heading the heading is ``sex`` and the label the
    category; under any other heading the heading is the category and ``sex``
    carries forward from the last audience heading."""
    f = audience_flag(c, cat).where(F.col("profile") == "B")
    w = _menu_window(c)
    last_sex = F.last(F.when(F.col("audience"), F.col("heading")), ignorenulls=True).over(w)
    return f.select(
        *c.scope, "shop", "locale_ord", "link_ord", "url",
        F.when(F.col("audience"), F.col("heading")).otherwise(F.coalesce(last_sex, F.lit(""))).alias("sex"),
        F.when(F.col("audience"), F.col("label")).otherwise(F.col("heading")).alias("category"),
    )


def menu_heading(c: Crawl) -> DataFrame:
    """Layout B menu links with their heading (first heading button under the fourth ancestor)."""
    b = profile_rows(c, category_links(c), "B")
    return b.select("shop", "locale_ord", "link_ord", "heading")
