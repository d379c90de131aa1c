"""Pages to element arrays: the one Python stage on the executors.

``with_elements`` adds ``nodes: array<struct>`` to every row that carries an
``html`` column. It runs the tree builder of :mod:`vitrine.functions.html`
once per page inside ``mapInArrow``, in Arrow batches, so Spark partitions
the pages and everything after it - selection, text cleaning, JSON, joins -
runs as native column expressions. Select only the columns needed before
calling it: Catalyst cannot prune or push filters through a Python stage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import html
from ..functions.nodes import Rule
from ..plans.broadcast import spread
from ..profiles import NAME_MASK_TAGS, element_tags

# The tree builder travels to the executors with the task, so workers need
# nothing installed beyond pyarrow.
cloudpickle.register_pickle_by_value(html)

NODE = T.StructType([
    T.StructField("node_ord", T.IntegerType()),
    T.StructField("end_ord", T.IntegerType()),
    T.StructField("parent_ord", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("ancestors", T.ArrayType(T.IntegerType())),
    T.StructField("tag", T.StringType()),
    T.StructField("classes", T.ArrayType(T.StringType())),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("text", T.StringType()),
    T.StructField("bare_text", T.StringType()),
])
# Product rules look at an element and what lies inside it, never at what is above.
ABOVE = ("parent_ord", "depth", "ancestors")
# Link rules look at an anchor alone.
AROUND = (*ABOVE, "node_ord", "end_ord", "text", "bare_text")


def with_elements(df: DataFrame, keep=None, mask=NAME_MASK_TAGS, html_col: str = "html",
                  keep_html: bool = False, without: tuple[str, ...] = (), rules: Iterable[Rule] | None = None) -> DataFrame:
    """Add the ``nodes`` array built from ``html_col``.

    ``keep`` limits the elements returned to those tags (ordinals still count
    every element); ``None`` keeps all. ``rules`` instead limits them to those
    with the tag and classes of one of these rules. Elements have the fields of ``NODE``
    but for those named in ``without``. The html column is dropped unless
    ``keep_html``.
    """
    out_fields = [f for f in df.schema.fields if keep_html or f.name != html_col]
    node = T.StructType([f for f in NODE.fields if f.name not in without])
    schema = T.StructType(out_fields + [T.StructField("nodes", T.ArrayType(node))])
    names = [f.name for f in out_fields]
    marks = None
    if rules is not None:
        marks = {}
        for rule in rules:
            marks.setdefault(rule.tag, []).append(frozenset(rule.classes))
        keep = marks
    keep_set = None if keep is None else frozenset(keep)
    return df.mapInArrow(html.arrow_mapper(names, html_col, keep_set, tuple(mask), fields=node.names, marks=marks), schema)


def with_profile_elements(df: DataFrame, keep_html: bool = False, rules: Iterable[Rule] | None = None) -> DataFrame:
    """``with_elements`` keeping only what some profile rule, or one of ``rules``, can match, and of that what product rules read."""
    return with_elements(df, keep=element_tags(), keep_html=keep_html, without=ABOVE, rules=rules)


def page_elements(pages: DataFrame) -> DataFrame:
    """Every fetched page with a body as one row per element.

    Exact copies of a fetch (same ``page_id``) are parsed once. Attributes
    are returned as a JSON object string.
    """
    bodies = spread(pages.where(F.col("html").isNotNull()).select("page_id", "url", "html"), "page_id").dropDuplicates(["page_id"])
    parsed = with_elements(bodies)
    el = parsed.select("page_id", "url", F.explode("nodes").alias("n"))
    return el.select(
        "page_id", "url",
        F.col("n.node_ord").alias("node_ord"),
        F.col("n.end_ord").alias("end_ord"),
        F.col("n.parent_ord").alias("parent_ord"),
        F.col("n.depth").alias("depth"),
        F.col("n.ancestors").alias("ancestors"),
        F.col("n.tag").alias("tag"),
        F.array_join(F.col("n.classes"), " ").alias("classes"),
        F.to_json(F.col("n.attrs")).alias("attrs"),
        F.col("n.text").alias("text"),
    )
