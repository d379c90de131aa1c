"""Product containers and the fields read from them.

Pages are parsed once; every field is then a higher-order array expression
over the page's elements, evaluated in one projection per container, so a
product costs one parse and no shuffle. Raw-body matches (layout B images and
sizes) are regular expressions over the html column before it is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions import nodes as N
from ..functions.nodes import Rule
from ..functions.text import crawler_trim, lower_each, normalize, strip_white
from ..profiles import IMAGE_MARKER_B, IMAGES_KEPT_B, PROFILE_A, PROFILE_B, SIZES_MARKER_B
from ..sources.tables import Crawl
from .elements import with_profile_elements
from .links import shop_pages, shop_snapshots

A, B = PROFILE_A, PROFILE_B
PRICE_RULES = (A.container, A.script, B.container, B.price)
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# a price run: digits, spaces, no-break spaces, dots and commas, digit at both ends
_PRICE_RUN = "([0-9](?:[0-9 \u00a0\u202f\u2007.,]*[0-9])?)"


# -- raw body -----------------------------------------------------------------

def script_images(html: Column) -> Column:
    """First image URLs matched on the whole raw body of a layout B page."""
    return F.slice(F.regexp_extract_all(html, F.lit(IMAGE_MARKER_B), 1), 1, IMAGES_KEPT_B)


def script_sizes(html: Column) -> Column:
    """Size names from the JSON array after the first sizes marker; NULL when unusable.

    The fragment ends at the first ']' after the marker, so a nested array
    makes it invalid, as does a missing marker, invalid JSON or an empty array.
    """
    at = F.instr(html, SIZES_MARKER_B)
    rest = F.substr(html, at + F.lit(len(SIZES_MARKER_B)))
    end = F.instr(rest, "]")
    frag = F.substring(rest, F.lit(1), end)
    v = J.strict_json(frag)
    objects = J.kind(v).startswith("ARRAY<OBJECT<")
    items = F.try_variant_get(v, "$.v", "array<variant>")
    names = F.transform(items, lambda e: F.coalesce(
        F.when(F.schema_of_variant(F.try_variant_get(e, "$.name", "variant")) == "STRING",
               F.try_variant_get(e, "$.name", "string")), F.lit("")))
    return F.when((at > 0) & (end > 0) & objects & (F.size(items) > 0), names)


# -- layout A -------------------------------------------------------------------

def offer_price(v: Column) -> tuple[Column, Column]:
    """(price, currency) from the first offer of a strict JSON array; (0.0, '') on any failure.

    ``v`` is :func:`vitrine.functions.json.strict_json` of the script text,
    computed once in an earlier projection.
    """
    is_array = J.kind(v).startswith("ARRAY")
    raw = J.string_at(v, "[0].offers.price")
    value = raw.try_cast("float")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    cur_kind = J.kind(v, "[0].offers.priceCurrency")
    cur_ok = cur_kind.isNull() | cur_kind.isin("STRING", "VOID")
    ok = F.coalesce(is_array & raw.rlike(_NUMBER) & finite & cur_ok, F.lit(False))
    price = F.when(ok, value.cast("double")).otherwise(F.lit(0.0))
    currency = F.when(ok, F.coalesce(J.string_at(v, "[0].offers.priceCurrency"), F.lit(""))).otherwise(F.lit(""))
    return price, currency


def gallery(nodes: Column, root: Column) -> Column:
    """Per gallery slot, the href of its first link, '' for a slot without one."""
    slots = N.select(nodes, A.gallery_slot, root)
    return F.transform(slots, lambda s: F.coalesce(
        N.attr(N.first(F.filter(nodes, lambda d: A.gallery_link.test(d) & N.inside(d, s))), "href"),
        F.lit("")))


def fields_a(nodes: Column | None = None, root: Column | None = None) -> dict[str, Column]:
    """Element-derived layout A fields; ``script`` feeds :func:`offer_price` in a later step."""
    nodes = F.col("nodes") if nodes is None else nodes
    root = F.col("root") if root is None else root
    return {
        "name": normalize(N.joined_text(N.select(nodes, A.name_field, root), "bare_text")),
        "color": normalize(N.joined_text(N.select(nodes, A.color, root))),
        "article": N.joined_text(N.select(nodes, A.article, root)),
        "description": normalize(N.joined_text(N.select(nodes, A.description, root))),
        "script": N.joined_text(N.select(nodes, A.script, root)),
        "stock_image_urls": gallery(nodes, root),
        "sizes": F.transform(N.select(nodes, A.size, root), lambda n: normalize(n["text"])),
        "composition_lines": F.array().cast("array<string>"),
    }


def with_offer_price(df: DataFrame, script: str = "script") -> DataFrame:
    """Add ``price`` and ``currency`` from the ``script`` column, parsing it once."""
    staged = df.withColumn("_offer", J.strict_json(F.col(script)))
    price, currency = offer_price(F.col("_offer"))
    return staged.withColumn("price", price).withColumn("currency", currency).drop("_offer")


# -- layout B -------------------------------------------------------------------

def price_run(text: Column) -> dict[str, Column]:
    """Number and currency text of a display price (grammar in the README)."""
    run = F.regexp_extract(text, _PRICE_RUN, 1)
    has = run != ""
    dec = F.regexp_extract(run, r"[.,]([0-9]{1,2})$", 1)
    whole = F.when(dec != "", F.substring(run, F.lit(1), F.length(run) - F.length(dec) - 1)).otherwise(run)
    digits = F.regexp_replace(whole, "[^0-9]", "")
    number = F.concat(digits, F.when(dec != "", F.concat(F.lit("."), dec)).otherwise(F.lit("")))
    pos = F.instr(text, run)
    rest = F.concat(F.substring(text, F.lit(1), pos - 1),
                    F.substr(text, pos + F.length(run)))
    return {"has": has, "number": number, "token": lower_each(strip_white(rest))}


def composition_lines(nodes: Column, root: Column) -> Column:
    outer = N.select(nodes, B.composition, root)
    lines = F.filter(nodes, lambda l: B.composition_line.test(l)
                     & F.exists(outer, lambda o: N.inside(l, o)))
    return F.transform(lines, lambda l: l["text"])


def line_items(line: Column) -> Column:
    """Kept ``(part, material, percent)`` items of one composition line."""
    pieces = F.split(line, ":", -1)
    two = F.size(pieces) == 2
    part = F.when(two, F.get(pieces, 0)).otherwise(F.lit(""))
    listed = F.when(two, F.get(pieces, 1)).otherwise(F.get(pieces, 0))
    tokens = F.transform(F.split(listed, ",", -1), lambda i: F.split(strip_white(i), " ", -1))
    kept = F.filter(tokens, lambda t: F.size(t) == 2)
    return F.transform(kept, lambda t: F.struct(part.alias("part"), F.get(t, 0).alias("material"),
                                                F.get(t, 1).alias("percent")))


def distinct_triples(lines: Column) -> Column:
    """Ordered distinct composition triples of a container, NULL when there are none."""
    flat = F.array_distinct(F.flatten(F.transform(lines, line_items)))
    return F.when(F.size(flat) > 0, flat)


def fields_b(nodes: Column | None = None, root: Column | None = None) -> dict[str, Column]:
    nodes = F.col("nodes") if nodes is None else nodes
    root = F.col("root") if root is None else root
    swatch = N.first(N.select(nodes, B.swatch, root))
    price_text = crawler_trim(N.joined_text(N.select(nodes, B.price, root)), " \n")
    return {
        "name": crawler_trim(N.joined_text(N.select(nodes, B.name_field, root))),
        "color": F.coalesce(N.attr(swatch, "data-color"), F.lit("")),
        "article": F.coalesce(N.attr(swatch, "data-articlecode"), F.lit("")),
        "description": normalize(N.joined_text(N.select(nodes, B.description, root))),
        "price_text": price_text,
        "composition_lines": composition_lines(nodes, root),
    }


# -- containers -------------------------------------------------------------------

def containers(parsed: DataFrame) -> DataFrame:
    """One row per product container of parsed pages that carry a ``profile`` column."""
    rule = (F.when(F.col("profile") == "A", F.filter("nodes", A.container.test))
            .when(F.col("profile") == "B", F.filter("nodes", B.container.test)))
    cols = [c for c in parsed.columns if c != "nodes"]
    ex = parsed.select(*cols, "nodes", F.posexplode(rule).alias("root_ord", "root"))
    return ex.withColumn("root_ord", F.col("root_ord").cast("int"))


def may_hold_product() -> Column:
    """False only for shop pages without a product container."""
    html = F.col("html")
    return F.when(F.col("profile") == "B", B.container.may_match(html)).otherwise(A.container.may_match(html))


def parsed_pages(snaps: DataFrame, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """Parse the shop page snapshots that may hold a product, computing the raw-body fields first.

    With ``rules`` only the elements that those may match are kept, and no raw-body fields.
    """
    is_b = F.col("profile") == "B"
    raw = [] if rules else [F.when(is_b, script_images(F.col("html"))).alias("b_images"),
                            F.when(is_b, script_sizes(F.col("html"))).alias("b_sizes")]
    pre = snaps.where(may_hold_product()).select("shop", "profile", "domain", "url", "page_id", "html", *raw)
    return with_profile_elements(pre, rules=rules)


def currency_tokens(c: Crawl) -> DataFrame:
    """The currency-token list, broadcast once its size is checked."""
    return c.dimension("currency_tokens", lambda: c.tokens)


def product_fields(rows: DataFrame, tokens: DataFrame) -> DataFrame:
    """All product fields for container rows of both layouts.

    Evaluated in stages - element text first, then JSON and price parsing on
    those columns - so every costly expression runs once per container.
    Layout B adds the raw-body images and sizes and looks its display-price
    currency text up in ``tokens``.
    """
    fa, fb = fields_a(), fields_b()
    is_a = F.col("profile") == "A"
    base = [c for c in rows.columns if c not in ("nodes", "root", "b_images", "b_sizes")]
    step = rows.select(
        *base,
        F.when(is_a, fa["name"]).otherwise(fb["name"]).alias("name"),
        F.when(is_a, fa["color"]).otherwise(fb["color"]).alias("color"),
        F.when(is_a, fa["article"]).otherwise(fb["article"]).alias("article"),
        F.when(is_a, fa["description"]).otherwise(fb["description"]).alias("description"),
        F.when(is_a, fa["script"]).alias("script"),
        F.when(~is_a, fb["price_text"]).alias("price_text"),
        F.when(is_a, fa["stock_image_urls"]).otherwise(F.col("b_images")).alias("stock_image_urls"),
        F.when(is_a, fa["sizes"]).otherwise(F.col("b_sizes")).alias("sizes"),
        F.when(~is_a, fb["composition_lines"]).alias("composition_lines"),
    )
    out = with_prices(step, tokens)
    composition = F.when(is_a, F.lit(None).cast("array<struct<part:string,material:string,percent:string>>")).otherwise(
        distinct_triples(F.col("composition_lines")))
    return out.withColumn("composition", composition)


def product_prices(rows: DataFrame, tokens: DataFrame) -> DataFrame:
    """``price`` and ``currency`` of :func:`product_fields` alone, for container rows parsed with :data:`PRICE_RULES`."""
    is_a = F.col("profile") == "A"
    step = rows.select(
        *[c for c in rows.columns if c not in ("nodes", "root")],
        F.when(is_a, fields_a()["script"]).alias("script"),
        F.when(~is_a, fields_b()["price_text"]).alias("price_text"))
    return with_prices(step, tokens)


def with_prices(step: DataFrame, tokens: DataFrame) -> DataFrame:
    """``price`` and ``currency`` in place of the ``script`` and ``price_text`` that show them."""
    is_a = F.col("profile") == "A"
    step = with_offer_price(step).withColumnsRenamed({"price": "a_price", "currency": "a_currency"})
    pr = price_run(F.col("price_text"))
    step = step.select("*", *[pr[k].alias(f"_{k}") for k in ("has", "number", "token")])
    tok = tokens.select(F.col("token").alias("_token"), F.col("currency").alias("_currency"))
    j = step.join(tok, "_token", "left")
    has = F.coalesce(F.col("_has"), F.lit(False))
    b_price = F.when(has, F.col("_number").try_cast("double")).otherwise(F.lit(0.0))
    b_currency = F.when(has, F.coalesce(F.col("_currency"), F.lit(""))).otherwise(F.lit(""))
    out = j.select(
        "*",
        F.when(is_a, F.col("a_price")).otherwise(b_price).alias("price"),
        F.when(is_a, F.col("a_currency")).otherwise(b_currency).alias("currency"),
    )
    drop = ("a_price", "a_currency", "_has", "_number", "_token", "_currency", "script", "price_text")
    return out.drop(*drop)


def shop_containers(c: Crawl, profile: str | None = None, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """Containers of every shop-host snapshot, or of one layout's, with elements (all, or those for ``rules``): the product roots."""
    return containers(parsed_pages(shop_snapshots(c, shop_pages(c, profile).where(may_hold_product())), rules))


# -- per-contract views ------------------------------------------------------------

def product_roots(c: Crawl) -> DataFrame:
    roots = shop_containers(c)
    return roots.select("shop", "url", "page_id", "root_ord")


def _one_profile(c: Crawl, profile: str, fields) -> DataFrame:
    return shop_containers(c, profile), fields()


def text_fields_a(c: Crawl) -> DataFrame:
    rows, f = _one_profile(c, "A", fields_a)
    return rows.select("url", "root_ord", *[f[k].alias(k) for k in ("name", "color", "article", "description")])


def text_fields_b(c: Crawl) -> DataFrame:
    rows, f = _one_profile(c, "B", fields_b)
    return rows.select("url", "root_ord", *[f[k].alias(k) for k in ("name", "color", "article", "description")])


def offer_prices(c: Crawl) -> DataFrame:
    rows, f = _one_profile(c, "A", fields_a)
    return with_offer_price(rows.select("url", "root_ord", f["script"].alias("script"))).drop("script")


def display_prices(c: Crawl) -> DataFrame:
    p = product_fields(shop_containers(c, "B"), currency_tokens(c))
    return p.select("url", "root_ord", "price", "currency")


def gallery_images(c: Crawl) -> DataFrame:
    rows, f = _one_profile(c, "A", fields_a)
    return rows.select("url", "root_ord", f["stock_image_urls"].alias("stock_image_urls"))


def element_sizes(c: Crawl) -> DataFrame:
    rows, f = _one_profile(c, "A", fields_a)
    return rows.select("url", "root_ord", f["sizes"].alias("sizes"))


def script_images_view(c: Crawl) -> DataFrame:
    rows = shop_containers(c, "B")
    return rows.select("url", "root_ord", F.col("b_images").alias("stock_image_urls"))


def script_sizes_view(c: Crawl) -> DataFrame:
    rows = shop_containers(c, "B")
    return rows.select("url", "root_ord", F.col("b_sizes").alias("sizes"))


def composition_rows(c: Crawl) -> DataFrame:
    rows, f = _one_profile(c, "B", fields_b)
    lines = rows.select("url", "root_ord", F.posexplode(f["composition_lines"]).alias("line_ord", "line"))
    items = lines.select("url", "root_ord", "line_ord", F.posexplode(line_items(F.col("line"))).alias("item_ord", "it"))
    return items.select("url", "root_ord", F.col("line_ord").cast("int").alias("line_ord"),
                        F.col("item_ord").cast("int").alias("item_ord"),
                        "it.part", "it.material", "it.percent")


def distinct_composition(c: Crawl) -> DataFrame:
    rows, f = _one_profile(c, "B", fields_b)
    return rows.select("url", "root_ord", distinct_triples(f["composition_lines"]).alias("composition"))
