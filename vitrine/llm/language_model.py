"""An interpolated, modified Kneser-Ney model of word sequences, counted in Spark.

Counts live in sorted hash arrays that the scoring workers map: words
(:mod:`.hash_arrays`), and for each length the sequences with their counts and
how many different words follow them (:mod:`.sequence_tables`). Only the
longest sequences are counted in the texts; the count of a shorter one is the
number of different words before it. Unseen words share one probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir
from .hash_arrays import ARROW_SCHEMA, SCHEMA, Shard, blocks, gathered, shard_count, shard_files, together, worker_arrays, write_shard
from .sequence_tables import sequence_blocks, sequence_keys, whole_shards, worker_table, write_table

END = b"\n"  # no word contains white space
ROWS_AT_ONCE = 256
TOKENS_AT_ONCE = 1 << 20
REMEMBERED_WORDS = 500_000
# Sequences whose shorter ones leave a task together.
SEQUENCES_AT_ONCE = 1 << 18
# Ids in sequences; training words are numbered from 2 on.
UNSEEN, START = 0, 1


class Hashes(dict):
    """The hash of every token that was asked for."""

    def __missing__(self, token: bytes) -> int:
        import xxhash

        self[token] = known = xxhash.xxh3_64_intdigest(token)
        return known


class Hasher:
    """Hashes of a text's tokens: its words, A-Z lower-cased and split at ASCII white space, and one end."""

    def __init__(self):
        self.known = Hashes()

    def __call__(self, text: str | None) -> np.ndarray:
        tokens = (text or "").encode().lower().split()
        tokens.append(END)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        return np.fromiter(map(self.known.__getitem__, tokens), np.uint64, len(tokens))


def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """A few rows at a time: the rows, the token hashes of their last column, and where each text starts."""
    hasher = Hasher()
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(start, ROWS_AT_ONCE)
            texts = [hasher(text) for text in rows.column(rows.num_columns - 1).to_pylist()]
            yield rows, np.concatenate(texts), np.cumsum([0, *map(len, texts[:-1])])


def counted(pieces: Iterator[np.ndarray], packed: Callable[[np.ndarray], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces, packed together for about a million tokens at a time before they leave the task."""
    held, size = [], 0
    for piece in pieces:
        held.append(piece)
        size += len(piece)
        if size > TOKENS_AT_ONCE:
            yield packed(np.concatenate(held))
            held, size = [], 0
    if size:
        yield packed(np.concatenate(held))


def sequences(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each token a row of ids: the ``length - 1`` tokens before it, START before the text, and its own."""
    at = np.arange(len(ids))
    place = at - np.repeat(starts, np.diff(np.append(starts, len(ids))))
    return np.stack([np.where(place >= back, ids[np.maximum(at - back, 0)], START) for back in range(length - 1, -1, -1)], axis=1)


@dataclass(frozen=True)
class Words:
    """The training tokens: exact counts and ids by hash. Frequent words have small ids, which take less room."""

    files: tuple[Shard, ...]
    shards: int
    tokens: int
    types: int

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The id and the training count of each token."""
        distinct, back = np.unique(hashes, return_inverse=True)
        counts = worker_arrays(self.files, self.shards, 2).find(distinct)[1]  # UNSEEN is 0, as is what isn't found
        return counts[back, 1], counts[back, 0]


@dataclass(frozen=True)
class Length:
    """The sequences of one length: their counts and, but for the longest, how they are continued.

    That is the sum of the counts of all continuations, and how many of them count once, twice and more often.
    """

    files: tuple[Shard, ...]
    width: int
    discounts: tuple[float, float, float]
    continued: tuple[int, int, int, int]  # the same four numbers over all sequences of this length


def count_words(texts: DataFrame, shards: int) -> Words:
    folder = fresh_dir(texts.sparkSession, "llm-words")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return counted((hashes for _, hashes, _ in hashed(batches)),
                       lambda hashes: blocks("words", hashes, np.ones((len(hashes), 1), np.int64), shards))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, shard, keys, counts in gathered(batches):
            rank = np.empty(len(keys), np.int64)
            rank[np.argsort(-counts[:, 0], kind="stable")] = np.arange(len(keys))
            yield write_shard(folder, name, shard, keys, np.stack([counts[:, 0], START + 1 + rank * shards + shard], axis=1))
            yield pa.RecordBatch.from_pylist([{"name": "tokens", "rows": int(counts.sum())}], schema=ARROW_SCHEMA)

    rows = together(texts.mapInArrow(count, SCHEMA), shards).mapInArrow(write, SCHEMA).collect()  # two short rows a shard
    total = {name: sum(row.rows for row in rows if row.name == name) for name in ("words", "tokens")}
    return Words(shard_files(texts.sparkSession, rows, "words"), shards, total["tokens"], total["words"])


def shorter(ids: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What counted sequences say about those one word shorter: each continues its beginning, and counts once for its end."""
    ends = np.zeros((len(ids), 5), np.int64)
    ends[:, 0] = 1
    beginnings = np.stack([np.zeros_like(times), times, times == 1, times == 2, times > 2], axis=1)
    return np.concatenate([ids[:, 1:], ids[:, :-1]]), np.concatenate([ends, beginnings])


def count_sequences(texts: DataFrame, words: Words, order: int) -> tuple[Length, ...]:
    """The sequences of 1 to ``order`` words."""
    folder, shards = fresh_dir(texts.sparkSession, "llm-sequences"), words.shards

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return counted((sequences(words.look_up(hashes)[0], starts, order) for _, hashes, starts in hashed(batches)),
                       lambda ids: sequence_blocks(ids, np.ones((len(ids), 1), np.int64), shards))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = []
        for shard, keys, ids, counts in whole_shards(batches, told):
            length = ids.shape[1]
            told.append(write_table(folder, f"sequences-{length}", shard, keys, counts))
            ids, times = ids[counts[:, 0] > 0], counts[counts[:, 0] > 0, 0]  # the others only begin a text
            numbers = {"all": times.sum(), "more": (times > 2).sum()} | {n: (times == n).sum() for n in (1, 2, 3, 4)}
            told += [{"name": f"{name}-{length}", "rows": int(n)} for name, n in numbers.items()]
            for start in range(0, len(ids) if length > 1 else 0, SEQUENCES_AT_ONCE):
                some = slice(start, start + SEQUENCES_AT_ONCE)
                yield sequence_blocks(*shorter(ids[some], times[some]), shards)
        yield pa.RecordBatch.from_pylist(told, schema=ARROW_SCHEMA)

    moved = texts.mapInArrow(count, SCHEMA)
    for _ in range(order):  # each step writes one length and passes on what was reported before
        moved = together(moved, shards).mapInArrow(write, SCHEMA)
    rows = moved.collect()  # a few short rows a shard

    def total(name: str) -> int:
        return sum(row.rows for row in rows if row.name == name)

    def known(length: int) -> Length:
        seen = [max(1, total(f"{n}-{length}")) for n in (1, 2, 3, 4)]
        share = seen[0] / (seen[0] + 2 * seen[1])
        discounts = tuple(min(n, max(0.1, n - (n + 1) * share * seen[n] / seen[n - 1])) for n in (1, 2, 3))
        continued = tuple(total(f"{name}-{length}") for name in ("all", "1", "2", "more"))
        return Length(shard_files(texts.sparkSession, rows, f"sequences-{length}"), 1 if length == order else 5, discounts, continued)

    return tuple(map(known, range(1, order + 1)))


def log10_probabilities(words: Words, lengths: tuple[Length, ...], ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The model's log10 probability of every token."""
    # With START before each text, the context of a token is the sequence that ends one place before it.
    ids, starts = np.insert(ids, starts, START), starts + np.arange(len(starts))
    longest = sequences(ids, starts, len(lengths))
    tokens = np.delete(np.arange(len(ids)), starts)
    p, after = np.full(len(tokens), 1 / (words.types + 1)), np.array([lengths[0].continued])
    for length, known in enumerate(lengths, 1):
        found = worker_table(known.files, words.shards, known.width).find(sequence_keys(longest[:, len(lengths) - length:]))
        seen, uses = found[tokens, 0], np.maximum(after[:, 0], 1)
        left = np.where(after[:, 0] > 0, after[:, 1:] @ np.array(known.discounts) / uses, 1.0)
        p = (seen - np.array([0.0, *known.discounts])[np.minimum(seen, 3)]) / uses + left * p
        after = found[tokens - 1, 1:]
    return np.log10(p)


def score(docs: DataFrame, training: DataFrame, order: int = 3) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``score`` is the log10 probability of the text under the model of ``order``
    words learned from all of ``training``, ``base_score`` that under add-one word counts;
    perplexity is ``pow(10, -score / n_tokens)``. ``n_known`` counts tokens
    seen in training. Both tables have ``doc_id, text``; null texts count as
    empty, which leaves the end token. Repeated rows count and stay.
    """
    shards = shard_count(training)
    words = count_words(training.select("text"), shards)
    lengths = count_sequences(training.select("text"), words, order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, hashes, starts in hashed(batches):
            ids, counts = words.look_up(hashes)
            base = np.log10((counts + 1) / (words.tokens + words.types + 1))
            columns = [np.diff(np.append(starts, len(ids))), np.add.reduceat((counts > 0).astype(np.int64), starts),
                       np.full(len(starts), words.tokens), np.add.reduceat(base, starts),
                       np.add.reduceat(log10_probabilities(words, lengths, ids, starts), starts)]
            yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, columns)], names=names)

    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
