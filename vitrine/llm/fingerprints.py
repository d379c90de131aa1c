"""Document fingerprints that stay close when a text is edited, and the search for close ones.

A fingerprint is a 128-bit SimHash: every pair of neighbouring words is
hashed, its bits vote with the pair's length as weight (long pairs are rarely
shared by chance), and the majority decides each bit. The share of differing
bits estimates the angle between two texts' weighted terms.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
BLOCK = 1 << 14
HEX_DIGITS = BITS // 4


def fingerprint(text: str) -> bytes:
    """The SimHash of a text; all bits are zero where it has no words."""
    import xxhash

    words = text.lower().encode().split()
    terms = list(map(b" ".join, zip(words, words[1:]))) or words
    votes = np.zeros(BITS)
    for start in range(0, len(terms), BLOCK):
        block = terms[start:start + BLOCK]
        hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, block)), np.uint8).reshape(-1, BITS // 8)
        weights = np.fromiter(map(len, block), np.float32, len(block))
        votes += weights @ (np.unpackbits(hashes, axis=1).astype(np.float32) - np.float32(0.5))
    return np.packbits(votes > 0).tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """The estimated cosine between two texts: 1 for equal fingerprints, 0 from half of the bits differing on."""
    differing = (int.from_bytes(one) ^ int.from_bytes(other)).bit_count()
    return max(0.0, math.cos(math.pi * differing / BITS))


def with_next(docs: DataFrame) -> DataFrame:
    """``part, guard, doc_id, text`` dealt so that each row's successor by doc_id follows it in its part.

    The ids are cut at quantiles, a few per task. The rows that start a part
    are repeated, as guards, at the end of the part before; those of the
    smallest id end the last part. No task has to see another one's rows.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    quantiles = texts.agg(F.min("doc_id"), F.percentile_approx("doc_id", [k / parts for k in range(1, parts)], 20 * parts)).first()
    starts = np.unique([quantiles[0], *(quantiles[1] or [])]) if quantiles[0] is not None else np.zeros(1, np.int64)
    shipped = spark.sparkContext.broadcast(starts)

    @F.pandas_udf("array<struct<part: int, guard: boolean>>")
    def places(ids: pd.Series) -> pd.Series:
        at = np.searchsorted(shipped.value, ids.to_numpy(), side="right") - 1
        last = len(shipped.value) - 1
        return pd.Series([
            [{"part": part, "guard": False}] + ([{"part": part - 1 if part else last, "guard": True}] if first else [])
            for part, first in zip(at.tolist(), (shipped.value[at] == ids.to_numpy()).tolist())])

    return texts.select(F.inline(places("doc_id")), "doc_id", "text").repartition("part").sortWithinPartitions(
        "part", "guard", "doc_id", "text")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited copy and of the next document.

    The edit replaces the last half of the characters by the first as many of
    the next document by doc_id; the first document follows the last. Null
    texts count as empty. Rows without a doc_id have no place in the order and
    are left out; rows that repeat a doc_id follow each other by text.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compared(doc_id: int, text: str, own: bytes, following: str, next_own: bytes) -> tuple:
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        edited_own = fingerprint(edited)
        return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), own.hex(), edited_own.hex(),
                likeness(own, edited_own), likeness(own, next_own))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = []
            for part, guard, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                if guard and before is None:
                    continue  # only the first guard of a part is a successor
                own = fingerprint(text)
                if before is not None:
                    rows.append(compared(*before, text, own))
                before = None if guard else (doc_id, text, own)
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema=pa.schema(list(zip(names, kinds))))

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return with_next(docs).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def blocks_per_half(prints: int, radius: int) -> int:
    """Into how many blocks to cut 64 bits so that a query takes the fewest look-ups and comparisons."""
    def effort(per_half: int) -> float:
        width = 64 // per_half
        lookups = 2 * per_half * sum(math.comb(width + (64 % per_half > 0), n) for n in range(radius // (2 * per_half) + 1))
        return lookups * (1 + prints / 2**width)

    return min(range(2, 17), key=effort)


def within_radius(prints: DataFrame, queries: DataFrame, radius: int = 15) -> DataFrame:
    """``query, found, bits``: the fingerprints of ``prints`` within ``radius`` bits of each of ``queries``.

    Both are tables of distinct values in the column ``fingerprint``. Another
    word in a text of 50 to 100 words moves its fingerprint by up to 15 bits in
    95 % of cases, in longer texts by less; unrelated texts differ in over 35.

    Cut into n blocks, two such fingerprints differ in at most radius / n bits
    of one block at least. There is one table per block, keyed by it, and each
    query looks its block up as it is and with so many bits flipped. Only rows
    that meet in a table are compared. No pair is missed and none is listed
    twice. The more fingerprints there are, the wider the blocks
    (:func:`blocks_per_half`), so that a look-up keeps meeting few of them.
    """
    per_half = blocks_per_half(prints.count(), radius)
    flipped = radius // (2 * per_half)
    cuts = [64 * k // per_half for k in range(per_half + 1)]
    widest = -(-64 // per_half)

    def blocks(halves: list[Column]) -> list[Column]:
        return [F.shiftrightunsigned(half, start).bitwiseAND(F.lit((1 << end - start) - 1 if end - start < 64 else -1).cast("long"))
                for half in halves for start, end in zip(cuts, cuts[1:])]

    def tables(df: DataFrame, name: str) -> DataFrame:
        halves = [F.conv(F.substring("fingerprint", start, 16), 16, -10).cast("long") for start in (1, 17)]
        split = df.select(*[half.alias(f"{name}_{k}") for k, half in enumerate(halves)])
        return split.select("*", F.posexplode(F.array(*blocks([F.col(f"{name}_0"), F.col(f"{name}_1")]))).alias("table", "block"))

    def written(name: str) -> Column:
        return F.lower(F.concat(*[F.lpad(F.hex(f"{name}_{k}"), 16, "0") for k in (0, 1)])).alias(name)

    changes = [sum(1 << bit for bit in bits) for n in range(flipped + 1) for bits in combinations(range(widest), n)]
    flips = F.lit(np.array(changes, np.uint64).view(np.int64))
    asked = tables(queries, "query").withColumn("block", F.explode(F.transform(flips, lambda flip: F.col("block").bitwiseXOR(flip))))
    differing = [F.col(f"query_{k}").bitwiseXOR(F.col(f"found_{k}")) for k in (0, 1)]
    bits = F.bit_count(differing[0]) + F.bit_count(differing[1])
    first_shared = F.coalesce(*[F.when(F.bit_count(block) <= flipped, F.lit(k)) for k, block in enumerate(blocks(differing))])
    met = asked.join(tables(prints, "found"), ["table", "block"])
    return met.where((bits <= radius) & (F.col("table") == first_shared)).select(written("query"), written("found"), bits.alias("bits"))
