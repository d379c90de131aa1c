"""Near-duplicate documents by SimHash and an inverted index over the bytes of the fingerprints.

Two fingerprints within ``max_bits`` bits share at least ``8 - max_bits`` of
their eight bytes, position by position. The index therefore posts each
distinct fingerprint under every choice of that many positional bytes: two
that meet under a posting have reached the guaranteed count of matches, and
no others are compared. Within a posting only the left-out bytes can differ,
so it holds at most ``256 ** max_bits`` fingerprints, whatever the data.

Verification is exact and needs no pairs: two fingerprints are within an even
number of bits exactly if flipping half as many bits in each can make them
equal. Fingerprints that meet in such a value link to the first that did.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import components
from .tables import staged

HASH_SEED = 42
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text: bit i is set if over half of its shingles' XXH64 hashes set it.

    A-Z are lower-cased, words are split at ASCII white space. A text of fewer
    words is one shingle; one without words has fingerprint zero.
    """
    import xxhash

    words = text.lower().split()
    shifted = [words[k:] for k in range(max(1, min(shingle_words, len(words))))]
    shingles = map(b" ".join, zip(*shifted)) if len(words) >= shingle_words else iter([b" ".join(words)] if words else [])
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BLOCK):
        octets = hashes[start:start + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, row, fingerprint`` for every row; ``row`` is a hash of the text, the fingerprint 64 bits as a signed long.

    A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py().encode(), shingle_words) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.int64())], names=["doc_id", "row", "fingerprint"])

    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("row"), text.alias("text")).mapInArrow(
        run, "doc_id long, row long, fingerprint long")


def posting_links(nodes: np.ndarray, values: np.ndarray, free_bits: list[int], flips: int) -> np.ndarray:
    """Rows ``a, b`` that link the nodes of a posting whose fingerprints are within ``2 * flips`` bits.

    The fingerprints ``values`` can differ in ``free_bits`` only. The links
    connect whatever is connected by all such pairs.
    """
    order = np.argsort(nodes)
    nodes, values = nodes[order], values[order]
    changes = np.array([sum(1 << bit for bit in bits) for n in range(flips + 1) for bits in combinations(free_bits, n)], np.uint64)
    # The first node of all that reach a value is the smallest.
    _, first, group = np.unique((values.view(np.uint64)[:, None] ^ changes).reshape(-1), return_index=True, return_inverse=True)
    met = first[group].reshape(len(nodes), -1) // len(changes)
    a, way = np.nonzero(met != np.arange(len(nodes))[:, None])
    return np.unique(np.stack([nodes[a], nodes[met[a, way]]], axis=1), axis=0)


def linked(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between ``nodes`` (``node, fingerprint``, both distinct) within ``max_bits`` bits."""
    left_out = list(combinations(range(8), max_bits))

    def kept_bits(positions: tuple[int, ...]) -> int:
        mask = (1 << 64) - 1 - sum(255 << 8 * position for position in positions)
        return mask - (1 << 64) if mask >> 63 else mask

    postings = nodes.select("node", "fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(kept_bits(positions))) for positions in left_out
    ])).alias("choice", "kept"))
    met = postings.groupBy("choice", "kept").agg(F.collect_list(F.struct("node", "fingerprint")).alias("members"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for choice, members in zip(batch.column(0).to_pylist(), batch.column(1)):
                free = [8 * position + bit for position in left_out[choice] for bit in range(8)]
                links = posting_links(*(members.values.field(k).to_numpy() for k in (0, 1)), free, max_bits // 2)
                yield pa.RecordBatch.from_arrays([pa.array(links[:, side]) for side in (0, 1)], names=["a", "b"])

    return met.where(F.size("members") > 1).select("choice", "members").mapInArrow(run, "a long, b long")


def grouped(marked: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint, component``: the group of each fingerprint in ``marked``, named by one of its fingerprints."""
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    distinct = staged(marked.select("fingerprint").distinct(), "distinct-fingerprints")
    groups = components(linked(distinct.select(F.col("fingerprint").alias("node"), "fingerprint"), max_bits))
    return distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest doc_id that can be reached over links of
    at most ``max_bits`` differing bits (an even number), the row's own
    included. Equal fingerprints always link, those of empty texts too. Rows
    without a doc_id take part and reach others, but never name a component;
    one that reaches no doc_id has a null component. Repeated rows stay.
    """
    marked = staged(fingerprints(docs, shingle_words), "fingerprints")
    smallest = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    groups = staged(smallest.join(grouped(marked, max_bits), "fingerprint"), "groups")
    named = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = groups.join(named, "component").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_classes(docs: DataFrame) -> DataFrame:
    """:func:`near_duplicates` with three-word shingles and two bits, fingerprints in hexadecimal."""
    return near_duplicates(docs).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest doc_id.

    Of different texts with that id, one stays; texts that share an id but are
    in different groups all stay. Rows without a doc_id can't be told apart by
    it and stay too.
    """
    marked = staged(fingerprints(docs.where("doc_id IS NOT NULL"), shingle_words), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    kept = first.join(grouped(marked, max_bits), "fingerprint").groupBy("component").agg(F.min("first").alias("first"))
    row = F.xxhash64(F.coalesce("text", F.lit("")))
    chosen = docs.withColumn("_row", row).join(kept.select("first.doc_id", F.col("first.row").alias("_row")), ["doc_id", "_row"], "left_semi")
    return chosen.dropDuplicates(["doc_id", "_row"]).select(docs.columns).unionByName(docs.where("doc_id IS NULL"))
