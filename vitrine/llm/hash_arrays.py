"""Tables of counts as sorted hash arrays: summed by Spark tasks, memory-mapped by workers.

A table maps unsigned 64-bit keys to one or more counts and is dealt into
shards by its keys. Tasks send sorted, packed blocks of a shard instead of
single rows; the task that gathers a shard adds them up and writes one file.
Workers of one machine that map a file share its pages, so a table may be much
larger than a worker's own memory. Where the shared folder is remote, Spark
brings each file to every executor once.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A packed block of one shard of a table, or, in ``path``, the file that holds all of it.
SCHEMA = "name string, shard long, keys binary, counts binary, path string, rows long, kind string"
ARROW_SCHEMA = pa.schema([("name", pa.string()), ("shard", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()),
                          ("path", pa.string()), ("rows", pa.int64()), ("kind", pa.string())])

# Input that one shard answers for; its task holds a few times as much.
BYTES_PER_SHARD = 16 << 20
# Rows that a task gathers before it adds them up for the first time.
ADD_UP_FROM = 1 << 19


class Shard(NamedTuple):
    shard: int
    path: str
    rows: int
    kind: str


def shard_count(texts: DataFrame) -> int:
    """How many shards the keys of a corpus need: one per shuffle partition, and more where the column ``text`` is large."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BYTES_PER_SHARD))


def together(df: DataFrame, shards: int) -> DataFrame:
    """All blocks of a shard in one task, one shard after another."""
    return df.repartition(shards, "name", "shard").sortWithinPartitions("name", "shard")


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each key; both halves of a key count, so that pairs with a common word spread."""
    mixed = (keys >> np.uint64(32)) * np.uint64(0x9E3779B1) + (keys & np.uint64(0xFFFFFFFF))
    return (mixed % np.uint64(shards)).astype(np.int64)


def planes(values: np.ndarray) -> bytes:
    """64-bit integers, all lowest bytes first, then the next ones: mostly zeros, which the shuffle compresses away."""
    return np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def from_planes(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<i8").reshape(-1)


def added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and the sums of their rows of ``counts``."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts, starts, axis=0) if len(keys) else counts


def blocks(name: str, keys: np.ndarray, counts: np.ndarray, shards: int) -> pa.RecordBatch:
    """Packed blocks, one per shard, of rows that are added up first."""
    keys, counts = added_up(keys, counts)
    shard = shard_of(keys, shards)
    order = np.argsort(shard, kind="stable")
    keys, counts, shard = keys[order], counts[order], shard[order]
    cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1), len(keys)]
    return pa.RecordBatch.from_pylist([
        {"name": name, "shard": int(shard[start]), "keys": planes(np.diff(keys[start:end], prepend=np.uint64(0)).view(np.int64)),
         "counts": planes(counts[start:end].reshape(-1))}
        for start, end in zip(cuts, cuts[1:]) if start < end], schema=ARROW_SCHEMA)


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, np.ndarray, np.ndarray]]:
    """The whole shards of a partition sorted by name and shard: ``name, shard, keys, counts``, added up."""
    def whole() -> tuple[str, int, np.ndarray, np.ndarray]:
        return *at, *added_up(np.concatenate([k for k, _ in held]), np.concatenate([c for _, c in held]))

    at, held, distinct, size = None, [], 0, 0
    for batch in batches:
        for row in batch.to_pylist():
            if held and at != (row["name"], row["shard"]):
                yield whole()
                held, distinct, size = [], 0, 0
            at = row["name"], row["shard"]
            keys = np.cumsum(from_planes(row["keys"]).view(np.uint64), dtype=np.uint64)
            held.append((keys, from_planes(row["counts"]).reshape(len(keys), -1)))
            size += len(keys)
            if size > 2 * distinct + ADD_UP_FROM:
                held = [whole()[2:]]
                distinct = size = len(held[0][0])
    if held:
        yield whole()


def location(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "/", uri)))


def is_remote(path: str) -> bool:
    return "://" in path and not path.startswith("file:")


def write_shard(folder: str, name: str, shard: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One file for one shard. A repeated task writes another file; only the one it reports is read."""
    path = f"{folder}/{name}-{shard:06d}-{uuid.uuid4().hex}"
    kind = np.min_scalar_type(int(counts.max())).str
    system, local = location(path)
    system.create_dir(os.path.dirname(local), recursive=True)
    with system.open_output_stream(local) as out:
        out.write(keys.tobytes())
        out.write(counts.astype(kind).tobytes())
    return pa.RecordBatch.from_pylist(
        [{"name": name, "shard": shard, "path": path, "rows": len(keys), "kind": kind}], schema=ARROW_SCHEMA)


def shard_files(spark: SparkSession, rows: list, name: str) -> tuple[Shard, ...]:
    """The files among ``rows`` that hold the table ``name``, ready for the workers to map."""
    files = tuple(sorted(Shard(row.shard, row.path, row.rows, row.kind) for row in rows if row.name == name and row.path))
    for file in files:
        if is_remote(file.path):
            spark.sparkContext.addFile(file.path)
    return files


class HashArrays:
    """The shards of one table, each mapped when first asked for."""

    def __init__(self, files: tuple[Shard, ...], shards: int, width: int):
        self.files, self.shards, self.width = {file.shard: file for file in files}, shards, width
        self.first_row = dict(zip(self.files, np.cumsum([0, *(file.rows for file in files)]).tolist()))
        self.mapped: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def open(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        if shard not in self.mapped:
            file = self.files[shard]
            path = SparkFiles.get(os.path.basename(file.path)) if is_remote(file.path) else location(file.path)[1]
            data = np.memmap(path, np.uint8, "r")
            self.mapped[shard] = data[:8 * file.rows].view(np.uint64), data[8 * file.rows:].view(file.kind).reshape(-1, self.width)
        return self.mapped[shard]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each of the sorted ``keys``: its row in the whole table, or -1, and its counts, or zeros."""
        rows, counts = np.full(len(keys), -1), np.zeros((len(keys), self.width), np.int64)
        shard = shard_of(keys, self.shards)
        order = np.argsort(shard, kind="stable")
        cuts = [0, *(np.flatnonzero(np.diff(shard[order])) + 1), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            asked = order[start:end]
            if len(asked) and (number := int(shard[asked[0]])) in self.files:
                own, found = self.open(number)
                at = np.minimum(np.searchsorted(own, keys[asked]), len(own) - 1)
                hit = own[at] == keys[asked]
                rows[asked[hit]] = at[hit] + self.first_row[number]
                counts[asked[hit]] = found[at[hit]]
        return rows, counts


@lru_cache(maxsize=32)
def worker_arrays(files: tuple[Shard, ...], shards: int, width: int) -> HashArrays:
    return HashArrays(files, shards, width)
