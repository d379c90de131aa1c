"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary is a rank file: one token per line, its bytes in base 64 and
its id, which is also its merge rank. The ``tokenizers`` library does the
merging. It works on characters, so every byte is written as one printable
character (:func:`byte_characters`) on the way in.

Texts are encoded in Arrow batches. White space followed by other characters
always starts a new piece in byte-level split patterns, so a text is cut there
and each distinct piece is encoded once and remembered by the worker.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import slices

# Characters with the Unicode property White_Space.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
# Characters of distinct pieces that a worker remembers before it starts anew.
REMEMBERED_CHARACTERS = 2_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a local rank file with their ids."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


def byte_characters() -> list[str]:
    """One printable character per byte: itself where printable, else from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def build_tokenizer(ranks: dict[bytes, int]):
    """A ``tokenizers`` model that merges as the ranks say.

    Any two tokens whose joined bytes are a token may merge, lowest rank
    first, so every split of every token is listed as a merge, by its rank.
    """
    from tokenizers import Tokenizer, models, pre_tokenizers

    characters = byte_characters()
    written = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = [
        (written[token[:cut]], written[token[cut:]])
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    vocabulary = {written[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer


class Encoder:
    """Encodes texts to packed ids; one per worker process and vocabulary."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        # A task has one core; the library's own threads would only wait for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}
        self.characters = 0

    def encode(self, text: str) -> bytes:
        pieces = PIECES.findall(text)
        if new := set(pieces).difference(self.known):
            added = sum(map(len, new))
            if self.characters + added > REMEMBERED_CHARACTERS:
                self.known.clear()
                self.characters, new = 0, set(pieces)
            self.characters += added
            listed = list(new)
            for piece, encoding in zip(listed, self.tokenizer.encode_batch_fast(listed, add_special_tokens=False)):
                ids = encoding.ids
                self.known[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return b"".join(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=2)
def worker_encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


def character_spans(text: bytes, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one character of each token, given the tokens' widths in bytes.

    Tokens that share the bytes of one character all span that character.
    """
    character_of = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80) - 1
    ends = np.cumsum(widths)
    return character_of[ends - widths], character_of[ends - 1] + 1


def encode(docs: DataFrame, ranks: dict[bytes, int], offsets: bool = False) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs`` (``doc_id, text``; others are ignored).

    ``ids`` packs the token ids as little-endian unsigned 32-bit integers,
    the layout that training shards store. With ``offsets``, array columns
    ``starts`` and ``ends`` give each token's characters in the text. A null
    text counts as empty, which has no tokens. Repeated rows stay repeated.
    """
    shipped = docs.sparkSession.sparkContext.broadcast((
        build_tokenizer(ranks).to_str(), {rank: len(token) for token, rank in ranks.items()} if offsets else {}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer_json, width_of = shipped.value
        encoder = worker_encoder(tokenizer_json)
        widths = np.zeros(max(width_of, default=0) + 1, np.int64)
        widths[list(width_of)] = list(width_of.values())
        for batch in slices(batches):
            texts = batch.column(1).to_pylist()
            ids = [encoder.encode(text) for text in texts]
            columns = [batch.column(0), pa.array(ids, pa.binary())]
            if offsets:
                spans = [character_spans(text.encode(), widths[np.frombuffer(packed, "<u4")])
                         for text, packed in zip(texts, ids)]
                columns += [pa.array([span[side] for span in spans], pa.list_(pa.int32())) for side in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "ids"] + ["starts", "ends"] * offsets
    schema = "doc_id long, ids binary" + ", starts array<int>, ends array<int>" * offsets
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, schema)


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``tokens`` (``doc_id, ids``) with the column ``decoded``: the bytes that the ids stand for.

    Bytes are joined before anything reads them as text, so a character split
    over several tokens comes back whole; cast ``decoded`` to string for the
    text. An id outside the vocabulary fails the job. Null ids decode to null.
    """
    shipped = tokens.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_of = shipped.value.__getitem__
        for batch in slices(batches):
            decoded = [None if packed is None else b"".join(map(token_of, np.frombuffer(packed, "<u4").tolist()))
                       for packed in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             names=["doc_id", "ids", "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def round_trip_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: token count, digest of the ids, and digest of what they decode to."""
    return decode(encode(docs, ranks), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_tokens, ids, text``: the token ids of every document and the text that they decode to."""
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))
