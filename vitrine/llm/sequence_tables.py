"""Counts of word sequences as sorted hash arrays, made to take little room.

A sequence is a row of word ids. On its way to the task that adds it up, a
block of sequences is sorted by first word and compressed. In the finished
table a sequence is known by its hash alone: the part of the table and the
place in it say some bits of the hash, and 32 more are stored. A sequence that
is not in the table is taken for another one about once in 400 million times.
Rows of counts repeat a lot, so each distinct one is stored once.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import SparkFiles

from .hash_arrays import ADD_UP_FROM, ARROW_SCHEMA, Shard, is_remote, location


def sequence_keys(ids: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of ids."""
    keys = np.zeros(len(ids), np.uint64)
    for column in ids.T:
        keys = (keys ^ (column.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
        keys = (keys ^ keys >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
        keys ^= keys >> np.uint64(29)
    return keys


def part_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each key: equal ranges of keys, in order."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal values."""
    cuts = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return [(start, end) for start, end in zip(cuts, cuts[1:]) if start < end]


def added_up(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct sequences in the order of their keys: keys, ids and the sums of their counts."""
    keys = sequence_keys(ids)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[starts], ids[order[starts]], np.add.reduceat(counts[order], starts, axis=0) if len(keys) else counts


def squeezed(values: np.ndarray) -> bytes:
    """A table of integers column by column, all lowest bytes first, without the bytes that are zero everywhere."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(values.T, "<i8").view(np.uint8).reshape(-1, 8).T[:width]
    return zstandard.ZstdCompressor(level=3).compress(np.ascontiguousarray(planes).tobytes())


def unsqueezed(packed: bytes, rows: int, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(-1, rows * columns)
    values = np.zeros((rows * columns, 8), np.uint8)
    values[:, :len(planes)] = planes.T
    return values.view("<i8").reshape(columns, rows).T


def sequence_blocks(ids: np.ndarray, counts: np.ndarray, shards: int) -> pa.RecordBatch:
    """Packed blocks, one per shard, of sequences that are added up first."""
    keys, ids, counts = added_up(ids, counts)
    found = []
    for start, end in runs(part := part_of(keys, shards)):
        order = start + np.argsort(ids[start:end, 0])
        rows = ids[order]
        rows[:, 0] = np.diff(rows[:, 0], prepend=0)
        found.append({"name": f"sequences-{ids.shape[1]}", "shard": int(part[start]), "keys": squeezed(rows),
                      "counts": squeezed(counts[order]), "rows": end - start, "kind": f"{ids.shape[1]} {counts.shape[1]}"})
    return pa.RecordBatch.from_pylist(found, schema=ARROW_SCHEMA)


def whole_shards(batches: Iterator[pa.RecordBatch], told: list[dict]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The shards of a partition sorted by name and shard: ``shard, keys, ids, counts``, added up.

    Rows that are no blocks, such as reports of files written before, are added to ``told``.
    """
    def whole() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, counts = np.concatenate([i for i, _ in held]), np.concatenate([c for _, c in held])
        held.clear()
        return added_up(ids, counts)

    at, held, distinct, size = None, [], 0, 0
    for batch in batches:
        for row in batch.to_pylist():
            if row["keys"] is None:
                told.append(row)
                continue
            if held and at != row["shard"]:
                yield at, *whole()
                distinct = size = 0
            at = row["shard"]
            length, width = map(int, row["kind"].split())
            ids = unsqueezed(row["keys"], row["rows"], length)
            ids[:, 0] = np.cumsum(ids[:, 0])
            held.append((ids, unsqueezed(row["counts"], row["rows"], width)))
            size += row["rows"]
            if size > 2 * distinct + ADD_UP_FROM:
                held.append(whole()[1:])
                distinct = size = len(held[0][0])
    if held:
        yield at, *whole()


def places(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each key, from its lowest bits, and the 32 bits above them."""
    return (keys & np.uint64((1 << bits) - 1)).astype(np.int64), (keys >> np.uint64(bits)).astype(np.uint32)


def write_table(folder: str, name: str, shard: int, keys: np.ndarray, counts: np.ndarray) -> dict:
    """One file for one shard, and the row that reports it. A repeated task writes another file; only the one it reports is read."""
    bits = max(0, len(keys).bit_length() - 4)
    bucket, rest = places(keys, bits)
    order = np.argsort(bucket << 32 | rest)
    _, first, code = np.unique(sequence_keys(counts), return_index=True, return_inverse=True)
    kind = np.min_scalar_type(len(first)).str
    path = f"{folder}/{name}-{shard:06d}-{uuid.uuid4().hex}"
    system, local = location(path)
    system.create_dir(os.path.dirname(local), recursive=True)
    with system.open_output_stream(local) as out:
        out.write(counts[first].astype("<i8").tobytes())
        out.write(np.cumsum(np.bincount(bucket + 1, minlength=(1 << bits) + 1)).astype("<u4").tobytes())
        out.write(rest[order].tobytes())
        out.write(code[order].astype(kind).tobytes())
    return {"name": name, "shard": shard, "path": path, "rows": len(keys), "kind": f"{bits} {len(first)} {kind}"}


class SequenceTable:
    """The shards of one table, each mapped when first asked for."""

    def __init__(self, files: tuple[Shard, ...], shards: int, width: int):
        self.files, self.shards, self.width = {file.shard: file for file in files}, shards, width
        self.mapped: dict[int, tuple] = {}

    def open(self, shard: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        if shard not in self.mapped:
            file = self.files[shard]
            path = SparkFiles.get(os.path.basename(file.path)) if is_remote(file.path) else location(file.path)[1]
            bits, distinct, kind = file.kind.split()
            sizes = [8 * self.width * int(distinct), 4 * ((1 << int(bits)) + 1), 4 * file.rows]
            counts, starts, rest, codes = np.split(np.asarray(np.memmap(path, np.uint8, "r")), np.cumsum(sizes))
            self.mapped[shard] = int(bits), counts.view("<i8").reshape(-1, self.width), starts.view("<u4"), rest.view("<u4"), codes.view(kind)
        return self.mapped[shard]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The counts of each key, or zeros."""
        found, part = np.zeros((len(keys), self.width), np.int64), part_of(keys, self.shards)
        order = np.argsort(part, kind="stable")
        for start, end in runs(part[order]):
            asked = order[start:end]
            if (number := int(part[asked[0]])) in self.files:
                bits, counts, starts, rest, codes = self.open(number)
                bucket, wanted = places(keys[asked], bits)
                at, end = starts.take(bucket).astype(np.int64), starts.take(bucket + 1).astype(np.int64)
                for power in reversed(range(int((end - at).max()).bit_length())):  # halves all buckets at once
                    ahead = at + (1 << power)
                    at = np.where((ahead <= end) & (rest.take(ahead - 1, mode="clip") < wanted), ahead, at)
                hit = np.flatnonzero((at < end) & (rest.take(at, mode="clip") == wanted))
                found[asked[hit]] = counts[codes.take(at[hit])]
        return found


@lru_cache(maxsize=32)
def worker_table(files: tuple[Shard, ...], shards: int, width: int) -> SequenceTable:
    return SequenceTable(files, shards, width)
