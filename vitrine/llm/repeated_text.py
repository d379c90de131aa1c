"""Exact removal of long strings that occur more than once in a corpus.

Comparing every ``length``-byte string of the corpus would take several times
its size, so strings are first compared in runs. The 64-byte piece with
the smallest hash inside a string is its anchor; neighbouring strings mostly
share it and form a run. Equal strings have equal anchors at equal distances, hence:

* a run whose whole content occurs again is repeated string by string;
* a run whose anchor occurs nowhere else has no repeated string;
* only the rest, where copies begin and end, is compared string by string.

Counts are kept in sorted hash arrays (:mod:`.hash_arrays`) with 64-bit
hashes; only keys that occur again are stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir
from .hash_arrays import SCHEMA, Shard, blocks, gathered, shard_count, shard_files, together, worker_arrays, write_shard

# Long enough that pieces hardly ever recur by chance.
ANCHOR_BYTES = 64
PIECE_BYTES = 1 << 20
KEYS_AT_ONCE = 1 << 20
BASE = 0x5851F42D4C957F2D
MIX = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


class Powers:
    """Powers of BASE and of its inverse, as far as a piece needs them."""

    def __init__(self, size: int):
        self.up, self.down = (np.full(size, base, np.uint64) for base in (BASE, pow(BASE, -1, 1 << 64)))
        for powers in (self.up, self.down):
            powers[0] = 1
            np.cumprod(powers, out=powers)


@dataclass
class Runs:
    """The runs of a piece: first string, number of strings, hash of the anchor and of the whole content."""

    first: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    contents: np.ndarray
    sums: np.ndarray
    powers: Powers

    def strings(self, chosen: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the strings of the chosen runs start, and their hashes."""
        sizes = self.sizes[chosen]
        starts = np.repeat(self.first[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return starts, hashes(self.sums, self.powers, starts, starts + length)


def hashes(sums: np.ndarray, powers: Powers, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the strings between two places, wherever they stand."""
    found = (sums[ends] - sums[starts]) * powers.down[starts]
    return (found ^ found >> np.uint64(29)) * MIX


def runs(octets: np.ndarray, valid: np.ndarray, length: int, powers: Powers) -> Runs:
    """The runs of all strings that start where ``valid`` says."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[octets] * powers.up[:len(octets)], dtype=np.uint64)])
    width = length - ANCHOR_BYTES + 1
    pieces = len(octets) - ANCHOR_BYTES + 1
    at = np.arange(pieces)
    # Smallest hash first, leftmost among equals; places fit into 32 bits.
    ranked = hashes(sums, powers, at, at + ANCHOR_BYTES) >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    padded = np.full(-(-pieces // width) * width, np.iinfo(np.uint64).max)
    padded[:pieces] = ranked
    table = padded.reshape(-1, width)
    until, since = np.minimum.accumulate(table, axis=1).reshape(-1), np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    starts = np.flatnonzero(valid)
    anchors = (np.minimum(since[starts], until[starts + width - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (np.diff(starts) != 1)])[:len(starts)])
    first, sizes, anchors = starts[begins], np.diff(np.append(begins, len(starts))), anchors[begins]
    shape = ((anchors - first) * length + sizes).astype(np.uint64)
    return Runs(first, sizes, hashes(sums, powers, anchors, anchors + ANCHOR_BYTES),
                hashes(sums, powers, first, first + sizes - 1 + length) ^ shape * MIX, sums, powers)


def pieces(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The bytes of the texts in pieces of bounded size: ``octets, valid, start`` in the joined texts.

    Pieces overlap so far that every string is whole in one of them, and is
    valid in only one. Strings that cross from one text to the next never are.
    """
    joined = np.frombuffer(b"".join(texts), np.uint8)
    valid = np.zeros(len(joined), bool)
    end = 0
    for text in texts:
        valid[end:max(end, end + len(text) - length + 1)] = True
        end += len(text)
    for start in range(0, len(joined), PIECE_BYTES):
        own = valid[start:start + PIECE_BYTES]
        if own.any():
            octets = joined[start:start + PIECE_BYTES + length - 1]
            yield octets, np.concatenate([own, np.zeros(len(octets) - len(own), bool)]), start


def text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """A few rows at a time, of about a piece together, with the bytes of their last column."""
    for batch in batches:
        texts = [text or b"" for text in batch.column(batch.num_columns - 1).to_pylist()]
        start = size = 0
        for at, text in enumerate(texts):
            size += len(text)
            if size >= PIECE_BYTES or at == len(texts) - 1:
                yield batch.slice(start, at + 1 - start), texts[start:at + 1]
                start, size = at + 1, 0


@dataclass(frozen=True)
class Repeats:
    """How often anchors, runs and single strings occur, where that is more than once."""

    length: int
    shards: int
    anchors: tuple[Shard, ...] = ()
    contents: tuple[Shard, ...] = ()
    strings: tuple[Shard, ...] = ()

    def times(self, files: tuple[Shard, ...], keys: np.ndarray) -> np.ndarray:
        distinct, back = np.unique(keys, return_inverse=True)
        return np.maximum(worker_arrays(files, self.shards, 1).find(distinct)[1][:, 0], 1)[back]

    def judge(self, found: Runs) -> tuple[np.ndarray, np.ndarray]:
        """Which runs are repeated as a whole, and which share their anchor with other content."""
        whole = self.times(self.contents, found.contents)
        return whole > 1, self.times(self.anchors, found.anchors) > whole

    def removed(self, texts: list[bytes], powers: Powers) -> np.ndarray:
        """For each byte of the joined texts, whether a repeated string covers it."""
        change = np.zeros(sum(map(len, texts)) + 1, np.int32)
        for octets, valid, start in pieces(texts, self.length):
            found = runs(octets, valid, self.length, powers)
            whole, unsure = self.judge(found)
            np.add.at(change, start + found.first[whole], 1)
            np.add.at(change, start + found.first[whole] + found.sizes[whole] - 1 + self.length, -1)
            places, keys = found.strings(unsure & ~whole, self.length)
            places = start + places[self.times(self.strings, keys) > 1]
            np.add.at(change, places, 1)
            np.add.at(change, places + self.length, -1)
        return np.cumsum(change[:-1]) > 0


def count_repeats(texts: DataFrame, repeats: Repeats, names: tuple[str, ...]) -> dict[str, tuple[Shard, ...]]:
    """Counts the named kinds of keys over all texts and stores those that occur more than once."""
    folder, length, shards = fresh_dir(texts.sparkSession, "llm-repeats"), repeats.length, repeats.shards

    def keys(found: Runs, name: str) -> np.ndarray:
        return found.strings(repeats.judge(found)[1], length)[1] if name == "strings" else getattr(found, name)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers(PIECE_BYTES + length + 1)
        held: dict[str, list[np.ndarray]] = {name: [] for name in names}

        def packed(least: int) -> Iterator[pa.RecordBatch]:
            for name, some in held.items():
                if (size := sum(map(len, some))) > least:
                    yield blocks(name, np.concatenate(some), np.ones((size, 1), np.int64), shards)
                    some.clear()

        for _, group in text_groups(batches):
            for octets, valid, _ in pieces(group, length):
                found = runs(octets, valid, length, powers)
                for name in names:
                    held[name].append(keys(found, name))
            yield from packed(KEYS_AT_ONCE)
        yield from packed(0)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, shard, distinct, counts in gathered(batches):
            if (again := counts[:, 0] > 1).any():
                yield write_shard(folder, name, shard, distinct[again], counts[again])

    rows = together(texts.mapInArrow(count, SCHEMA), shards).mapInArrow(write, SCHEMA).collect()  # one short row a shard
    return {name: shard_files(texts.sparkSession, rows, name) for name in names}


def find_repeats(docs: DataFrame, length: int = 200) -> Repeats:
    """All strings of ``length`` bytes that start at two places or more of the texts in ``docs``."""
    shards = shard_count(docs)
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    by_run = Repeats(length, shards, **count_repeats(texts, Repeats(length, shards), ("anchors", "contents")))
    return Repeats(length, shards, by_run.anchors, by_run.contents, **count_repeats(texts, by_run, ("strings",)))


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for every row of ``docs`` (``doc_id, text``).

    Every byte that a repeated string of ``length`` bytes covers goes, in all
    its copies; overlapping ones count, and repeats inside a text too.
    ``removed`` lists the maximal runs of removed bytes as ``start, end``,
    ``kept`` joins the other bytes. Null texts count as empty. Rows that are
    repeated are copies of each other and lose their texts like any others.
    """
    repeats = find_repeats(docs, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers(PIECE_BYTES + length + 1)
        for rows, texts in text_groups(batches):
            removed, end, found = repeats.removed(texts, powers), 0, []
            for text in texts:
                own = removed[end:end + len(text)]
                end += len(text)
                edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2).tolist()
                kept = np.frombuffer(text, np.uint8)[~own].tobytes()
                found.append((len(text), [{"start": start, "end": stop} for start, stop in edges], kept))
            columns = [pa.array([row[k] for row in found], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([rows.column(0), *columns], names=["doc_id", "n_bytes", "removed", "kept"])

    kinds = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def removal_digests(docs: DataFrame) -> DataFrame:
    """:func:`without_repeats` as counts and a digest of what is kept."""
    removed = without_repeats(docs)
    return removed.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
