"""Selectors over the per-page element array.

A page's elements are an ``array<struct>`` column (see
:mod:`vitrine.operators.elements`). A :class:`Rule` is the data form of a
simple CSS selector - tag, required classes, required attributes and exact
attribute values - and compiles to a predicate over one element, so all
field extraction stays in Spark's higher-order array functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    tag: str
    classes: tuple[str, ...] = ()
    attrs: tuple[str, ...] = ()
    equals: tuple[tuple[str, str], ...] = ()

    def may_match(self, html: Column) -> Column:
        """False only for pages that cannot hold an element with this rule's classes.

        A class name reaches the parsed attribute either literally or spelled
        with character references; pages with a numeric reference or a named
        one that decodes to a character of the names (taken from the standard
        library's HTML5 entity table) are kept, and so are pages with NUL
        characters, which the parser deletes. Lets a job skip parsing pages
        that cannot match, with the same result.
        """
        if not self.classes:
            return F.lit(True)
        literal = F.lit(True)
        for name in self.classes:
            literal = literal & html.contains(F.lit(name))
        chars = set("".join(self.classes))
        refs = ["&#", "\0"] + sorted("&" + ref for ref, value in html5.items() if value in chars)
        spelled = F.lit(False)
        for ref in refs:
            spelled = spelled | html.contains(F.lit(ref))
        return literal | spelled

    def test(self, n: Column) -> Column:
        cond = n["tag"] == F.lit(self.tag)
        for name in self.classes:
            cond = cond & F.array_contains(n["classes"], F.lit(name))
        for name in self.attrs:
            cond = cond & F.map_contains_key(n["attrs"], F.lit(name))
        for name, value in self.equals:
            cond = cond & (F.try_element_at(n["attrs"], F.lit(name)) == F.lit(value))
        return cond


def attr(n: Column, name: str) -> Column:
    """Attribute value of element ``n``, NULL when absent."""
    return F.try_element_at(n["attrs"], F.lit(name))


def inside(n: Column, outer: Column) -> Column:
    """True when element ``n`` is a descendant of element ``outer``."""
    return (n["node_ord"] > outer["node_ord"]) & (n["node_ord"] <= outer["end_ord"])


def select(nodes: Column, rule: Rule, within: Column | None = None) -> Column:
    """Elements matching ``rule``, in document order, optionally under ``within``."""
    if within is None:
        return F.filter(nodes, rule.test)
    return F.filter(nodes, lambda n: rule.test(n) & inside(n, within))


def joined_text(matches: Column, field: str = "text") -> Column:
    """Concatenated text of a match array; '' when there is no match."""
    return F.array_join(F.transform(matches, lambda n: n[field]), "")


def first(matches: Column) -> Column:
    return F.get(matches, 0)
