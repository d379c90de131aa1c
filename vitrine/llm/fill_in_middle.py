"""Fill-in-the-middle examples: texts cut at two unit boundaries and put in another order.

A model that is to fill gaps learns from texts whose middle stands last. Where
to cut follows from the document's id alone, so repeated runs agree. Each
character belongs to one of four classes, and a wavelet matrix over the classes
of many joined texts counts unit boundaries before any place in constant time.
Bisection on these counts finds the cuts of all texts at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import slices

INSIDE, WORD_END, BLANK, LINE_END = range(4)
# The classes of the characters that end a unit; the end of a text ends its last unit.
UNITS = {"lines": (LINE_END,), "words": (WORD_END,), "characters": (INSIDE, WORD_END, BLANK, LINE_END)}
# Characters with the Unicode property White_Space.
BLANKS = np.zeros(0x3001, bool)
BLANKS[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = True
SENTINELS = ("<P>", "<S>", "<M>")
ROWS_AT_ONCE = 256


class BitVector:
    """Bits with a count of the ones before each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed[:-(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, places: np.ndarray) -> np.ndarray:
        """How many ones stand before each place."""
        word = places >> 6
        mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletMatrix:
    """Symbols of ``bits`` bits: one bit vector per bit, highest first, after which zeros move before ones."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, BitVector(ones), int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def count(self, symbol: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands from each start up to its end."""
        for bit, vector, zeros in self.levels:
            ones = vector.rank(starts), vector.rank(ends)
            starts, ends = (zeros + ones[0], zeros + ones[1]) if symbol >> bit & 1 else (starts - ones[0], ends - ones[1])
        return ends - starts


def character_classes(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of each code point of the joined texts that end before ``ends``."""
    blank = BLANKS[np.minimum(points, 0x3000)] & (points <= 0x3000)
    last = np.append(blank[1:], True)
    last[ends - 1] = True
    return np.where(points == 0x0A, LINE_END, np.where(blank, BLANK, np.where(last, WORD_END, INSIDE))).astype(np.uint8)


class Boundaries:
    """Where units end in several texts."""

    def __init__(self, texts: list[str], unit: str):
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        classes = character_classes(points, self.ends[sizes > 0])
        self.closing = UNITS[unit]
        self.matrix = WaveletMatrix(classes, 2)
        closed = np.isin(classes[self.ends[sizes > 0] - 1], self.closing)
        self.units = self.before(self.ends)
        self.units[sizes > 0] += ~closed

    def before(self, places: np.ndarray) -> np.ndarray:
        """How many units of its text end up to each place, one for each text."""
        return sum(self.matrix.count(symbol, self.starts, places) for symbol in self.closing)

    def after(self, units: np.ndarray) -> np.ndarray:
        """The character of each text at which so many of its units have ended."""
        low, high = self.starts, self.ends
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.before(middle) >= units
            low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
        return low - self.starts


def draws(doc_id: int | None, seed: int) -> tuple[int, ...]:
    """Four 32-bit numbers that depend on the id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[at:at + 4]) for at in (0, 4, 8, 12))


def rearranged(docs: DataFrame, unit: str = "lines", percent: int = 100, suffix_first_percent: int = 50,
               seed: int = 7, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs`` (``doc_id, text``).

    A text of ``n`` units is cut after two random numbers of them. ``output``
    is, by ``form``: ``psm``, prefix, suffix and middle behind their sentinels;
    ``spm``, the suffix first; ``plain``, the text as it is. Plain are empty
    texts, those that contain a sentinel, and all but ``percent`` of the
    others. A null text counts as empty, a null id as an empty one. Repeated
    rows stay and are cut alike. No sentinel may start as it ends, so that
    :func:`restored` finds them.
    """
    if any(mark[:k] == mark[-k:] for mark in sentinels for k in range(1, len(mark))) or len({*sentinels, ""}) < 4:
        raise ValueError("sentinels must differ, and none may start as it ends")
    before, behind, between = sentinels

    def arranged(doc_id: int | None, text: str, first: int, second: int) -> tuple:
        _, _, chance, order = draws(doc_id, seed)
        if not text or chance % 100 >= percent or any(mark in text for mark in sentinels):
            return "plain", None, None, text
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        if order % 100 < suffix_first_percent:
            return "spm", first, second - first, f"{behind}{suffix}{before}{prefix}{between}{middle}"
        return "psm", first, second - first, f"{before}{prefix}{behind}{suffix}{between}{middle}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ROWS_AT_ONCE):
            ids, texts = (column.to_pylist() for column in batch.columns)
            found = Boundaries(texts, unit)
            drawn = np.array([draws(doc_id, seed)[:2] for doc_id in ids], np.int64) % (found.units[:, None] + 1)
            cuts = (found.after(drawn.min(axis=1)).tolist(), found.after(drawn.max(axis=1)).tolist())
            columns = zip(*map(arranged, ids, texts, *cuts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.units), *map(pa.array, columns, kinds)], names=names)

    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The text that an output of :func:`rearranged` was made from."""
    before, behind, between = sentinels

    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        rest = F.substr(output, F.lit(len(first) + 1))
        one = F.substring_index(rest, second, 1)
        rest = F.substr(rest, F.length(one) + len(second) + 1)
        two = F.substring_index(rest, between, 1)
        return one, two, F.substr(rest, F.length(two) + len(between) + 1)

    prefix, suffix, middle = parts(before, behind)
    suffix_first, prefix_second, middle_last = parts(behind, before)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(prefix_second, middle_last, suffix_first)).otherwise(output))


def infilling_digests(docs: DataFrame) -> DataFrame:
    """:func:`rearranged` by lines, with digests of each output and of the text restored from it."""
    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    return rearranged(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
        digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
