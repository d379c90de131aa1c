"""Benchmark passages in texts, found despite a few edits.

A passage with at most k edits, cut into k + 1 pieces, has at least one piece
left untouched. All pieces of all items go into one automaton that reports
their exact hits in one pass over a text; Myers' bit-parallel edit distance
then checks the item around each hit.

Texts are compared as UTF-8 bytes, without regard to case and with any white
space as a space, so edits count bytes and positions can be mapped back.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACED = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
MATCHES = "array<struct<item_id: bigint, edits: int, start: int, end: int>>"
# Bytes of items that are searched for at once; larger benchmarks take several passes.
BLOCK_BYTES = 1 << 20


class Item(NamedTuple):
    """``whole`` items are too short to tell a passage by and count only where they stand as whole words."""

    item_id: int
    text: str
    edits: int
    whole: bool


def folded(text: str) -> str:
    """``text`` with one character per byte, ready to compare."""
    return text.casefold().encode().translate(SPACED).decode("latin-1")


def in_word(character: str) -> bool:
    """Whether a character of a folded text belongs to a word; bytes of other than ASCII characters do."""
    return character.isalnum() or character > "\x7f"


def closest(pattern: str, text: str) -> tuple[int, int]:
    """The fewest edits between ``pattern`` and any part of ``text``, and where the first such part ends."""
    places: dict[str, int] = {}
    for i, character in enumerate(pattern):
        places[character] = places.get(character, 0) | 1 << i
    full = (1 << len(pattern)) - 1
    last = 1 << len(pattern) - 1
    up, down, edits = full, 0, len(pattern)
    best = (edits, 0)
    for end, character in enumerate(text, 1):
        same = places.get(character, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | full & ~(level | up), up & level
        edits += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | full & ~(level | rise), rise & level
        if edits < best[0]:
            best = (edits, end)
    return best


class Finder:
    """Searches texts for the items; one per worker process and set of items."""

    def __init__(self, items: tuple[Item, ...]):
        import ahocorasick

        self.items = items
        places: dict[str, list[tuple[int, int]]] = {}
        for number, item in enumerate(items):
            cuts = [len(item.text) * k // (item.edits + 1) for k in range(item.edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                places.setdefault(item.text[start:end], []).append((number, start))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, (len(piece), found))
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """The best match of each item: ``item_id, edits, start, end`` in characters, the end exclusive."""
        searched = folded(text)
        best: dict[int, tuple[int, int, int]] = {}
        checked = set()
        for last, (length, places) in self.pieces.iter(searched):
            for number, offset in places:
                item = self.items[number]
                if item.whole:
                    start, end = last + 1 - length, last + 1
                    if number not in best and not any(map(in_word, searched[max(0, start - 1):start] + searched[end:end + 1])):
                        best[number] = (0, start, end)
                    continue
                # Hits that place the item within a few bytes of each other share one check.
                step = item.edits + 1
                place = (last + 1 - length - offset) // step
                if (number, place) in checked:
                    continue
                checked.add((number, place))
                left = max(0, place * step - item.edits)
                edits, end = closest(item.text, searched[left:(place + 1) * step + len(item.text) + item.edits])
                if edits <= item.edits and (number not in best or edits < best[number][0]):
                    tail = searched[max(0, left + end - len(item.text) - edits):left + end]
                    best[number] = (edits, left + end - closest(item.text[::-1], tail[::-1])[1], left + end)
        # Letters can change their length with their case, so each one's end is taken from its folded form.
        ends = list(accumulate(len(folded(character)) for character in text)) if best else []
        return [(self.items[number].item_id, edits, bisect_right(ends, start), bisect_right(ends, end))
                for number, (edits, start, end) in sorted(best.items())]


@lru_cache(maxsize=2)
def worker_finder(items: tuple[Item, ...]) -> Finder:
    return Finder(items)


def item_blocks(items: DataFrame, edit_rate: float, least_bytes: int) -> Iterator[tuple[Item, ...]]:
    """The distinct items in blocks of bounded size."""
    block, size = [], 0
    for item_id, text in items.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        text = folded(text or "").strip(" ")
        if not text:
            continue
        if block and size + len(text) > BLOCK_BYTES:
            yield tuple(block)
            block, size = [], 0
        whole = len(text) < least_bytes
        block.append(Item(item_id, text, 0 if whole else int(len(text) * edit_rate), whole))
        size += len(text)
    if block:
        yield tuple(block)


def passages(items: DataFrame, edit_rate: float = 0.05, least_bytes: int = 25) -> Column:
    """A column over ``text``: the items that it contains, with at most ``edit_rate`` edits per byte.

    ``items`` has ``item_id, text``. Items of fewer than ``least_bytes`` are
    found without edits and as whole words only; null and empty ones never are.
    Null and empty texts contain none. Each item is reported once per text,
    where it fits best.
    """
    spark = items.sparkSession

    def finder(block: tuple[Item, ...]):
        shipped = spark.sparkContext.broadcast(block)

        @F.pandas_udf(MATCHES)
        def find(texts: pd.Series) -> pd.Series:
            search = worker_finder(shipped.value)
            return pd.Series([
                [dict(zip(("item_id", "edits", "start", "end"), match)) for match in search.find(text or "")] for text in texts])

        return find

    return F.concat(F.array().cast(MATCHES), *[finder(block)("text") for block in item_blocks(items, edit_rate, least_bytes)])


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits, start, end``: every benchmark item that a document contains."""
    found = docs.select("doc_id", "text").select("doc_id", passages(items).alias("found"))
    return found.select("doc_id", F.inline("found"))


def without_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose texts contain no benchmark item."""
    return docs.where(F.size(passages(items)) == 0)
