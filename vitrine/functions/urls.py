"""URL handling as column expressions: host extraction and reference resolution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
_LINE_END = "[\n\r\u0085\u2028\u2029]"  # what a dot in a pattern does not match
_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)"


def scheme(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, _SCHEME, 1))


def host(url: Column) -> Column:
    """Lower-cased host of an absolute http(s) URL, '' when it has none."""
    authority = F.regexp_extract(url, r"^[Hh][Tt][Tt][Pp][Ss]?://([^/?#]*)", 1)
    no_user = F.regexp_replace(authority, r"^.*@", "")
    return F.lower(F.regexp_replace(no_user, r":[0-9]*$", ""))


def on_host(url: Column, domain: Column) -> Column:
    """True when ``url`` is http(s) and its host equals ``domain`` exactly."""
    return (host(url) == F.lower(domain)) & (domain != F.lit(""))


def strip_fragment(url: Column) -> Column:
    return F.regexp_replace(url, r"#.*$", "")


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4 over a path, written with array functions."""
    segs = F.split(path, "/")
    n = F.size(segs)

    def step(acc, i):
        seg = F.element_at(segs, i)
        last = i == n
        popped = F.when(F.size(acc) > 1, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc)
        return (
            F.when(seg == ".", F.when(last, F.concat(acc, F.array(F.lit("")))).otherwise(acc))
            .when(seg == "..", F.when(last, F.concat(popped, F.array(F.lit("")))).otherwise(popped))
            .otherwise(F.concat(acc, F.array(seg)))
        )

    absolute = path.startswith("/")
    start = F.when(absolute, F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    first = F.when(absolute, F.lit(2)).otherwise(F.lit(1))
    kept = F.aggregate(
        F.when(n >= first, F.sequence(first, n)).otherwise(F.array().cast("array<int>")),
        start,
        step,
    )
    joined = F.array_join(kept, "/")
    cleaned = F.when(absolute & (F.size(kept) == 1), F.lit("/")).otherwise(joined)
    # Hardly any path has such segments, and taking one apart costs far more than looking for them.
    return F.when(path.startswith(".") | path.contains("/."), cleaned).otherwise(path)


def _split(ref: Column):
    """(path, query-with-?, has_query) of a reference without its fragment."""
    no_frag = strip_fragment(ref)
    path = F.regexp_extract(no_frag, r"^([^?]*)", 1)
    query = F.regexp_extract(no_frag, r"(\?.*)$", 1)
    return no_frag, path, query


def resolve(base: Column, href: Column) -> Column:
    """Resolve ``href`` against the absolute ``base`` URL (RFC 3986 5.2).

    Handles absolute, scheme-relative, root-relative, query-only and
    relative references, removes '.' and '..' segments and drops the
    fragment. An empty or fragment-only ``href`` resolves to the base
    without its fragment.
    """
    base_nf = strip_fragment(base)
    b_scheme = F.regexp_extract(base, _SCHEME, 1)
    b_auth = F.regexp_extract(base, r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/?#]*)", 1)
    b_rest = F.substr(base_nf, F.length(b_scheme) + F.length(b_auth) + 2)
    b_path = F.regexp_extract(b_rest, r"^([^?]*)", 1)
    b_query = F.regexp_extract(b_rest, r"(\?.*)$", 1)

    ref, r_path, r_query = _split(href)
    has_scheme = ref.rlike(_SCHEME)
    r_scheme = F.regexp_extract(ref, _SCHEME, 1)
    r_rest = F.substr(ref, F.length(r_scheme) + 2)

    # absolute reference: scheme + authority + cleaned path + query
    a_auth = F.regexp_extract(r_rest, r"^(//[^/?#]*)", 1)
    a_tail = F.substr(r_rest, F.length(a_auth) + 1)
    a_path = F.regexp_extract(a_tail, r"^([^?]*)", 1)
    a_query = F.regexp_extract(a_tail, r"(\?.*)$", 1)
    absolute = F.concat(r_scheme, F.lit(":"), a_auth, remove_dot_segments(a_path), a_query)

    # scheme-relative: '//host/path'
    s_auth = F.regexp_extract(ref, r"^(//[^/?#]*)", 1)
    s_tail = F.substr(ref, F.length(s_auth) + 1)
    s_path = F.regexp_extract(s_tail, r"^([^?]*)", 1)
    s_query = F.regexp_extract(s_tail, r"(\?.*)$", 1)
    scheme_rel = F.concat(b_scheme, F.lit(":"), s_auth, remove_dot_segments(s_path), s_query)

    prefix = F.concat(b_scheme, F.lit(":"), b_auth)
    root_rel = F.concat(prefix, remove_dot_segments(r_path), r_query)
    query_only = F.concat(prefix, b_path, r_query)
    same_doc = F.concat(prefix, b_path, b_query)
    merged_dir = F.when((b_auth != "") & (b_path == ""), F.lit("/")).otherwise(
        F.regexp_extract(b_path, r"^(.*/)", 1)
    )
    relative = F.concat(prefix, remove_dot_segments(F.concat(merged_dir, r_path)), r_query)

    # Most links of a shop: a path from the root, which needs no taking apart.
    plain = href.startswith("/") & ~href.startswith("//") & ~href.contains("/.") & ~href.rlike(_LINE_END)
    return (
        F.when(plain, F.concat(prefix, ref))
        .when(has_scheme, absolute)
        .when(ref.startswith("//"), scheme_rel)
        .when(ref.startswith("/"), root_rel)
        .when(ref == "", same_doc)
        .when(ref.startswith("?"), query_only)
        .otherwise(relative)
    )
