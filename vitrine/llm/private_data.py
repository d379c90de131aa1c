"""Personal data in texts: fixed forms, and unseen identifiers found by the company they keep.

Emails, IP addresses, card numbers and phone numbers have forms that regular
expressions find. They are the seeds of a bootstrap: the words that stand
before them become patterns, scored by how often an identifier follows them
among all their uses in the corpus; words that nearly always announce one kind
of identifier then reveal identifier-like strings of other forms, which in
turn support further patterns. Everything is native expressions and joins.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.broadcast import bounded
from .tables import staged


class Form(NamedTuple):
    """``guard`` is a cheap test that every text with a match passes."""

    pattern: str
    guard: str


# Greedy parts that can't match in another way are possessive, which keeps the matcher from recursing.
FORMS = {
    "email": Form(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@[A-Za-z0-9-]"),
    "ip": Form(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
    "card": Form(r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){12}"),
    "phone": Form(r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9][\x20().0-9-]"),
}
# Digits in groups, joined by brackets, dots, hyphens or slashes; the token holds nothing else but closing punctuation.
DIGITS = r"""[+(]?[0-9]++(?:[()./-]{1,2}[0-9]++)*+(?=[.,;:!?)\]"']*+(?:\s|\z))"""
# Such tokens joined by single spaces, with four digits in sight; an IP address stands for itself.
NUMBER = (r"(?<![^\s\[\"'])(?=[+(]?[0-9](?:(?:[()./-]{0,2}|\)?\x20\(?)[0-9]){3})"
          rf"{DIGITS}(?:\)?\x20(?![0-9]++(?:\.[0-9]++){{3}}(?![.0-9])){DIGITS})*+")
# Numbers in groups, and strings without white space that hold four digits or an at sign.
IDENTIFIER_LIKE = Form(
    rf"(?:{NUMBER}|[^\s0-9@]*+(?:@\S++|[0-9][^\s0-9]*+[0-9][^\s0-9]*+[0-9][^\s0-9]*+[0-9]\S*+))", r"@|[0-9]\S*\x20?\(?[0-9]")
CHUNK = 256


def running_totals(widths: Column) -> Column:
    """The sums of the leading 1, 2, ... elements; in chunks, so that long arrays stay cheap."""
    def sums(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0).cast("long")),
                           lambda done, value: F.concat(done, F.array(F.element_at(done, -1) + value)))

    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.size(widths) / CHUNK).cast("int")),
                         lambda k: sums(F.slice(widths, k * CHUNK + 1, F.lit(CHUNK))))
    before = sums(F.transform(chunks, lambda chunk: F.element_at(chunk, -1)))
    return F.flatten(F.zip_with(chunks, F.slice(before, F.lit(1), F.size(before) - 1), lambda chunk, offset: F.transform(
        F.slice(chunk, F.lit(2), F.size(chunk)), lambda total: total + offset)))


def with_matches(docs: DataFrame, forms: dict[str, Form]) -> DataFrame:
    """``docs`` with, for each form, an array of its matches: ``kind, start, end, hit, before``.

    Matches are leftmost and don't overlap. Positions count code points, the
    end is exclusive. ``before`` is the word before the match, lower-cased.
    """
    def parts(kind: str) -> Column:
        pattern = forms[kind].pattern
        # Each part runs from the end of the last match to the end of the next.
        found = F.regexp_extract_all("text", F.lit(rf"(?s)\G.*?(?:{pattern})"), 0)

        def part(text: Column) -> Column:
            hit = F.regexp_extract(text, pattern, 0)
            backwards = F.reverse(F.substr(text, F.lit(1), F.length(text) - F.length(hit)))
            word = F.reverse(F.regexp_extract(backwards, r"^\s++(\S++)", 1))
            return F.struct(F.length(text).cast("long").alias("width"), hit.alias("hit"), F.lower(word).alias("before"))

        guarded = F.when(F.col("text").rlike(forms[kind].guard), F.transform(found, part))
        return guarded.alias(f"{kind}_parts")

    def matches(kind: str) -> Column:
        column = F.col(f"{kind}_parts")
        ends = running_totals(F.transform(column, lambda part: part["width"]))
        placed = F.zip_with(column, ends, lambda part, end: F.struct(
            F.lit(kind).alias("kind"), (end - F.length(part["hit"])).alias("start"), end.alias("end"), part["hit"], part["before"]))
        return F.coalesce(placed, F.array().cast(MATCHES)).alias(kind)

    cut = docs.select("*", *map(parts, forms))
    return cut.select(*docs.columns, *map(matches, forms))


MATCHES = "array<struct<kind: string, start: bigint, end: bigint, hit: string, before: string>>"


def of_kind(spans: Column | str, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def passes_luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled and reduced by 9 above 9, and the rest sum to a multiple of 10."""
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda done, place: done + F.element_at(
        F.when(place % 2 == 1, F.array(*map(F.lit, range(10)))).otherwise(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))),
        F.substr(digits, F.length(digits) - place + 1, F.lit(1)).cast("int") + 1))
    return total % 10 == 0


def is_valid(match: Column) -> Column:
    digits = F.regexp_replace(match["hit"], "[^0-9]", "")
    size = F.length(digits)
    return (
        F.when(match["kind"] == "ip", F.forall(F.split(match["hit"], r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
            r"^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])\z")))
        .when(match["kind"] == "card", size.between(13, 19) & F.when(size.between(13, 19), passes_luhn(digits)).otherwise(False))
        .when(match["kind"] == "phone", size.between(9, 15))
        .otherwise(True)
    )


def base_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``base``: all valid matches of the fixed forms, by kind as listed, then start."""
    found = with_matches(docs, FORMS)
    return found.select(*docs.columns, F.filter(F.concat(*FORMS), is_valid).alias("base"))


def score_patterns(uses: DataFrame, seeds: DataFrame, occurrences: DataFrame, least_instances: int, least_score: float,
                   rounds: int) -> DataFrame:
    """``before, kind, score``: words that announce a kind of identifier.

    ``uses`` counts ``before, hit``; ``seeds`` are ``hit, kind``. In each round
    a word scores the share of all its occurrences that known identifiers of a
    kind follow, and the strings after accepted words become known with the
    best score of their words.
    """
    known = seeds.withColumn("certainty", F.lit(1.0))
    for step in range(rounds):
        scored = uses.join(known, "hit").groupBy("before", "kind").agg(
            F.sum(F.col("n") * F.col("certainty")).alias("followed"), F.count("*").alias("instances"))
        accepted = staged(
            scored.where(F.col("instances") >= least_instances).join(occurrences, "before")
            .select("before", "kind", (F.col("followed") / F.col("occurrences")).alias("score"))
            .where(F.col("score") >= least_score), "patterns")
        if step < rounds - 1:
            found = uses.join(accepted, "before").select("hit", "kind", F.col("score").alias("certainty"))
            known = staged(known.unionByName(found).groupBy("hit", "kind").agg(F.max("certainty").alias("certainty")), "identifiers")
    return accepted


def revealed_spans(texts: DataFrame, least_instances: int, least_score: float, rounds: int) -> DataFrame:
    """``row, revealed``: for each text with any, the identifiers that only their context reveals."""
    likely = texts.where(F.col("text").rlike(IDENTIFIER_LIKE.guard)).select(F.xxhash64("text").alias("row"), "text").groupBy("row").agg(
        F.count("*").alias("copies"), F.first("text").alias("text"))
    marked = base_spans(with_matches(likely, {"other": IDENTIFIER_LIKE}))
    # A number can end before the fourth digit in sight, where that one belongs to a word.
    others = F.filter("other", lambda o: o["hit"].rlike("@|(?:[0-9][^0-9]*+){4}") & ~F.exists("base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"])))
    strings = staged(marked.select("row", "copies", F.explode(F.concat("base", others)).alias("m")).select(
        "row", "copies", "m.*").where("before != ''"), "identifier-like")

    uses = staged(strings.groupBy("before", "hit").agg(F.sum("copies").alias("n")), "uses")
    seeds = strings.where("kind != 'other'").select("hit", "kind").distinct()
    words = staged(uses.groupBy("before").agg(F.count("*").alias("hits")).where(F.col("hits") >= least_instances).select("before"), "words")
    occurrences = staged(
        texts.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("before"))
        .join(bounded(words), "before", "left_semi").groupBy("before").agg(F.count("*").alias("occurrences")), "occurrences")
    patterns = score_patterns(uses, seeds, occurrences, least_instances, least_score, rounds)

    kinds = strings.where("kind = 'other'").drop("kind").join(patterns, "before").groupBy("row", "start", "end", "hit", "before").agg(
        F.max_by("kind", F.struct("score", "kind")).alias("kind"))
    return staged(kinds.groupBy("row").agg(
        F.collect_list(F.struct("kind", "start", "end", "hit", "before")).alias("revealed")), "revealed")


def private_spans(docs: DataFrame, least_instances: int = 5, least_score: float = 0.6, rounds: int = 2) -> DataFrame:
    """``document, text, base, spans``: each row of ``docs`` and the personal data in its ``text``.

    ``base`` holds the valid matches of the fixed forms, ``spans`` those and
    the identifiers that context reveals, both by kind, then start. A revealed
    identifier never overlaps a base match. A null text counts as empty and
    has no spans. Repeated rows stay, with equal spans.
    """
    texts = docs.select(F.struct(*docs.columns).alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    revealed = revealed_spans(texts, least_instances, least_score, rounds)
    every = F.concat("base", F.coalesce("revealed", F.array().cast(MATCHES)))
    by_kind = [F.array_sort(of_kind(every, kind)) for kind in FORMS]
    return base_spans(texts).withColumn("row", F.xxhash64("text")).join(revealed, "row", "left").select(
        "document", "text", "base", F.concat(*by_kind).alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced by its kind, as in ``[EMAIL]``; ``n_chars``, where present, follows the text."""
    def step(done: Column, span: Column) -> Column:
        pieces = F.array(F.substr("text", done["end"] + 1, span["start"] - done["end"]), F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        fresh = span["start"] >= done["end"]
        return F.struct(F.greatest(done["end"], span["end"]).alias("end"),
                        F.when(fresh, F.concat(done["pieces"], pieces)).otherwise(done["pieces"]).alias("pieces"))

    start = F.struct(F.lit(0).cast("long").alias("end"), F.array().cast("array<string>").alias("pieces"))
    in_order = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    clean = F.aggregate(in_order, start, step, lambda done: F.concat(F.array_join(done["pieces"], ""), F.substr("text", done["end"] + 1, F.length("text"))))
    cleaned = private_spans(docs).select("document", F.when(F.size("spans") > 0, clean).otherwise(F.col("document.text")).alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.coalesce(F.length("clean"), F.lit(0)).cast("long")}
    return cleaned.select(*[changed.get(name, F.col("document")[name]).alias(name) for name in docs.columns])


def span_digests(docs: DataFrame) -> DataFrame:
    """:func:`private_spans` as counts by kind and a digest of the positions of the base matches."""
    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(of_kind("base", kind)).cast("long").alias(f"n_{kind}") for kind in FORMS]
    return private_spans(docs.select("doc_id", "text")).select(
        "document.doc_id", *counts, F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
