"""Phrases whose words stand together more often than their frequency explains.

A phrase can only be frequent if every phrase inside it is. So candidates grow
word by word: a longer one is considered where two frequent phrases overlap and
where a table of hashed counts, which never counts too few, reaches the
minimum. Candidates go into double-array tries over word numbers. Each trie is
one file that the workers map, so that its size costs a worker no memory.

Texts are turned into word numbers once. Counting then moves the states of all
positions of a million words through a trie together, one digit of a word
number after another, and counts the accepting states; Spark adds up the
counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.broadcast import bounded
from ..session import fresh_dir
from .hash_arrays import (ARROW_SCHEMA, SCHEMA, Shard, blocks, gathered, shard_count, shard_files, together,
                          worker_arrays, write_shard)
from .language_model import sequence_keys
from .tables import slices, staged

# Pieces of a text end at these characters, and no phrase crosses them. The byte that marks them is in no UTF-8 text.
PIECE_ENDS, MARK = b".,;:!?\n\v\f\r", b"\xff"
PIECES = bytes.maketrans(PIECE_ENDS, MARK * len(PIECE_ENDS))
UNKNOWN = "und"
WORDS_AT_ONCE = 1 << 19
# Distinct words, of all languages together, that a worker holds at a time.
REMEMBERED_WORDS = 150_000
ROWS_AT_ONCE = 256
PHRASES_PER_TRIE = 1 << 20
DIGITS = 4  # of 8 bits, in a word number
FREE = -1


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, A-Z lower-cased, with MARK where a piece ends."""
    return (text or "").encode().lower().translate(PIECES).replace(MARK, b" \xff ").split()


def count_words(texts: DataFrame) -> DataFrame:
    """``lang, word, n`` over ``texts`` (``lang, text``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            for own in counts.values():
                own.pop(MARK, None)
            langs = pa.array([lang for lang, own in counts.items() for _ in own], pa.string())
            words = pa.array([word for own in counts.values() for word in own], pa.binary()).cast(pa.string())
            times = pa.array([n for own in counts.values() for n in own.values()], pa.int64())
            counts.clear()
            return pa.RecordBatch.from_arrays([langs, words, times], names=["lang", "word", "n"])

        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                counts.setdefault(lang, Counter()).update(words_of(text))
                if sum(map(len, counts.values())) > REMEMBERED_WORDS:
                    yield packed()
        yield packed()

    return texts.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Numbers:
    """Numbers from 1 on for the words of a vocabulary, each language for itself."""

    files: tuple[Shard, ...]
    shards: int

    def look_up(self, lang: str, words: list[bytes]) -> np.ndarray:
        """The number of each word, 0 for unknown ones."""
        keys = word_keys(lang, words)
        order = np.argsort(keys)
        found = np.empty(len(keys), np.int64)
        found[order] = worker_arrays(self.files, self.shards, 1).find(keys[order])[0] + 1
        return found


def word_keys(lang: str, words: list[bytes]) -> np.ndarray:
    import xxhash

    seed = xxhash.xxh3_64_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh3_64_intdigest(word, seed) for word in words), np.uint64, len(words))


def number_words(vocabulary: DataFrame, shards: int) -> tuple[Numbers, DataFrame]:
    """Numbers for ``vocabulary`` (``lang, word, n``), and the vocabulary with the column ``number``."""
    folder = fresh_dir(vocabulary.sparkSession, "llm-word-numbers")

    def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
        langs = np.array(batch.column(0).to_pylist(), object)
        words = np.array([word.encode() for word in batch.column(1).to_pylist()], object)
        for lang in set(langs):
            at = np.flatnonzero(langs == lang)
            yield lang, at, words[at].tolist()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, at, words in by_language(batch):
                yield blocks("words", word_keys(lang, words), np.ones((len(at), 1), np.int64), shards)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, shard, own, counts in gathered(batches):
            yield write_shard(folder, name, shard, own, counts)

    rows = together(vocabulary.select("lang", "word").mapInArrow(keys, SCHEMA), shards).mapInArrow(write, SCHEMA).collect()
    numbers = Numbers(shard_files(vocabulary.sparkSession, rows, "words"), shards)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(batch.num_rows, np.int64)
            for lang, at, words in by_language(batch):
                found[at] = numbers.look_up(lang, words)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=["lang", "word", "n", "number"])

    return numbers, vocabulary.select("lang", "word", "n").mapInArrow(numbered, "lang string, word string, n long, number long")


def as_numbers(texts: DataFrame, numbers: Numbers) -> DataFrame:
    """``numbers``: the packed word numbers of each text, 0 where no phrase goes on."""
    def packed(found: np.ndarray) -> bytes:
        useful = found > 0
        useful[1:] |= found[:-1] > 0  # of unknown words in a row, the first is enough
        return found[useful].astype("<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict[bytes, int]] = {}
        for batch in slices(batches, ROWS_AT_ONCE):
            rows: dict[str, list[list[bytes]]] = {}
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                rows.setdefault(lang, []).append(words_of(text) + [MARK])
            if sum(map(len, known.values())) > REMEMBERED_WORDS:
                known.clear()
            held = []
            for lang, listed in rows.items():
                own = known.setdefault(lang, {})
                new = list(set().union(*listed).difference(own))
                own.update(zip(new, numbers.look_up(lang, new).tolist()))
                own[MARK] = 0
                held += [packed(np.fromiter(map(own.__getitem__, words), np.int64, len(words))) for words in listed]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["numbers"])

    return texts.mapInArrow(run, "numbers binary")


def number_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The word numbers of many texts together, about :data:`WORDS_AT_ONCE` at a time."""
    held, size = [], 0
    for batch in slices(batches, ROWS_AT_ONCE):
        held += batch.column(0).to_pylist()
        size += sum(map(len, held[-batch.num_rows:])) // 4
        if size > WORDS_AT_ONCE:
            yield np.frombuffer(b"".join(held), "<u4").astype(np.int64)
            held, size = [], 0
    if size:
        yield np.frombuffer(b"".join(held), "<u4").astype(np.int64)


def digits(numbers: np.ndarray) -> np.ndarray:
    """Rows of word numbers as rows of bytes, highest first; FREE for the words that a row lacks (number 0)."""
    found = numbers.astype(">u4").view(np.uint8).reshape(len(numbers), -1).astype(np.int16)
    found[np.repeat(numbers == 0, DIGITS, axis=1)] = FREE
    return found


def double_array(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base, check, phrase`` for rows of word numbers, each followed by zeros up to the longest.

    From a state ``s``, the digit ``d`` leads to the state ``base[s] + d`` if
    ``check`` of that is ``s``. State 0 is the root. ``phrase`` is, for a state
    that ends a phrase, the row of that phrase plus 1, else 0.
    """
    order = np.lexsort(phrases.T[::-1])
    symbols = digits(phrases[order])
    rows, depth = symbols.shape
    present = symbols != FREE
    changed = np.ones((rows, depth), bool)
    changed[1:] = np.logical_or.accumulate(symbols[1:] != symbols[:-1], axis=1)
    # Nodes by depth; node 0 is the root, and a row's node is the last that began at or before the row.
    parents, labels, above, last = [], [], np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    total = 1
    for level in range(depth):
        begins = changed[:, level] & present[:, level]
        own = total - 1 + np.cumsum(begins)
        parents.append(above[begins])
        labels.append(symbols[begins, level].astype(np.int64))
        above = own
        last = np.where(present[:, level], own, last)
        total += int(begins.sum())
    parent, label = np.concatenate(parents), np.concatenate(labels)

    by_parent = np.argsort(parent, kind="stable")
    firsts = np.flatnonzero(np.diff(parent[by_parent], prepend=-1))
    families = np.diff(np.append(firsts, len(parent)))
    base, free = place_families(label[by_parent], firsts, families)
    base_of = np.zeros(total, np.int64)
    base_of[parent[by_parent][firsts]] = base
    state = np.concatenate([[0], base_of[parent] + label])
    bases, check, phrase = np.zeros(len(free), np.int32), np.full(len(free), FREE, np.int32), np.zeros(len(free), np.int64)
    bases[state] = base_of
    check[state[1:]] = state[parent]
    phrase[state[last]] = order + 1
    return bases, check, phrase


def place_families(labels: np.ndarray, firsts: np.ndarray, families: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A base for each family of sibling nodes, such that no two nodes share a place; and which places stay free.

    Large families go first, while there is room. Many at a time try a random
    base; those that meet no taken place and no other family keep it.
    """
    rng = np.random.default_rng(1)
    free = np.ones(2 * len(labels) + 1024, bool)
    free[:256] = False  # keeps bases from being negative
    owner = np.zeros(len(free), np.int64)
    base = np.zeros(len(families), np.int64)
    waiting = np.argsort(-families, kind="stable")
    waiting = waiting[families[waiting] > 1]
    while len(waiting):
        some = waiting[:max(64, len(waiting) // 4)]
        sizes = families[some]
        begins = np.cumsum(sizes) - sizes
        member = np.repeat(firsts[some] - begins, sizes) + np.arange(sizes.sum())
        tried = rng.integers(256, len(free) - 256, len(some))
        places = np.repeat(tried, sizes) + labels[member]
        number = np.repeat(np.arange(len(some)), sizes)
        fits = np.logical_and.reduceat(free[places], begins)
        open_places = places[fits[number]]
        owner[open_places] = number[fits[number]]
        fits &= np.logical_and.reduceat(owner[places] == number, begins)
        free[places[fits[number]]] = False
        base[some[fits]] = tried[fits]
        waiting = np.concatenate([some[~fits], waiting[len(some):]])
        if fits.mean() < 0.05:
            more = len(free) // 2
            free, owner = np.append(free, np.ones(more, bool)), np.append(owner, np.zeros(more, np.int64))
    single = np.flatnonzero(families == 1)
    places = np.flatnonzero(free)[:len(single)]
    if len(places) < len(single):
        more = len(single)
        free = np.append(free, np.ones(more, bool))
        places = np.flatnonzero(free)[:len(single)]
    base[single] = places - labels[firsts[single]]
    free[places] = False
    return base, np.append(free, np.ones(256, bool))


@dataclass(frozen=True)
class Tries:
    """Candidates in tries by their first word: one file each, and ``phrases``, their word numbers by trie and row."""

    files: tuple[Shard, ...]
    shards: int
    phrases: DataFrame | None = None

    def matches(self, numbers: np.ndarray, longest: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``trie, length, places, rows``: where the phrases of a trie begin in a row of word numbers."""
        arrays = worker_arrays(self.files, self.shards, 1)
        padded = np.concatenate([numbers, np.zeros(longest, np.int64)])
        octets = padded.astype(">u4").view(np.uint8).reshape(-1, DIGITS)
        places = np.flatnonzero((numbers > 0) & (padded[1:len(numbers) + 1] > 0))
        trie = trie_of(numbers[places], self.shards)
        for shard in arrays.files:
            slots, phrase = arrays.open(shard)
            base, check = slots.view(np.int32).reshape(-1, 2).T
            at = places[trie == shard]
            state = np.zeros(len(at), np.int64)
            for length in range(1, longest + 1):
                for digit in range(DIGITS):
                    reached = base[state] + octets[at + length - 1, digit].astype(np.int64)
                    goes_on = check[reached] == state
                    at, state = at[goes_on], reached[goes_on]
                rows = phrase[state, 0].astype(np.int64)
                yield shard, length, at[rows > 0], rows[rows > 0] - 1


def trie_of(first: np.ndarray, tries: int) -> np.ndarray:
    return first % tries


def build_tries(candidates: DataFrame, longest: int) -> Tries:
    """Tries of ``candidates`` (``words``: arrays of word numbers); their number follows that of the candidates."""
    tries = 1 + candidates.count() // PHRASES_PER_TRIE
    folder = fresh_dir(candidates.sparkSession, "llm-tries")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def built() -> Iterator[pa.RecordBatch]:
            phrases = np.concatenate(held)
            base, check, phrase = double_array(phrases)
            slots = np.stack([base, check], axis=1).view(np.uint64).reshape(-1)
            yield write_shard(folder, "trie", at, slots, phrase[:, None])
            yield pa.RecordBatch.from_pylist(
                [{"name": "phrases", "shard": at, "keys": phrases.astype("<i8").tobytes()}], schema=ARROW_SCHEMA)

        at, held = None, []
        for batch in batches:
            shard = batch.column(0).to_numpy()
            rows = np.stack([batch.column(k).to_numpy() for k in range(1, longest + 1)], axis=1)
            for one in np.unique(shard).tolist():
                if held and one != at:
                    yield from built()
                    held = []
                at = one
                held.append(rows[shard == one])
        if held:
            yield from built()

    columns = [F.coalesce(F.get("words", k), F.lit(0)).cast("long").alias(f"word_{k}") for k in range(longest)]
    dealt = candidates.select((F.get("words", 0) % tries).cast("long").alias("trie"), *columns)
    written = staged(dealt.repartition(tries, "trie").sortWithinPartitions("trie").mapInArrow(write, SCHEMA), "tries")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, packed in zip(*(column.to_pylist() for column in batch.columns)):
                rows = np.frombuffer(packed, "<i8").reshape(-1, longest)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), shard)), pa.array(np.arange(len(rows))),
                     pa.array([[number for number in row if number] for row in rows.tolist()], pa.list_(pa.int64()))],
                    names=["trie", "row", "words"])

    phrases = written.where("name = 'phrases'").select("shard", "keys").mapInArrow(listed, "trie long, row long, words array<long>")
    trie_rows = written.where("name = 'trie'").drop("keys", "counts").collect()  # one short row a trie
    return Tries(shard_files(candidates.sparkSession, trie_rows, "trie"), tries, phrases)


def longer_candidates(texts: DataFrame, known: Tries | None, length: int, least: int, words: int, shards: int) -> DataFrame:
    """``words``: the phrases of ``length`` words that may occur ``least`` times.

    ``known`` holds the candidates of one word less; for pairs, every numbered
    word is one. ``words`` is the number of words in the corpus, which sets the
    size of the table of hashed counts.
    """
    buckets = 1 << max(16, int(4 * words).bit_length())
    folder = fresh_dir(texts.sparkSession, "llm-phrase-buckets")
    files = known and Tries(known.files, known.shards)

    def possible(numbers: np.ndarray) -> np.ndarray:
        """Rows of word numbers where two shorter candidates overlap."""
        if files is None:
            begins = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
        else:
            shorter = np.zeros(len(numbers) + 1, bool)
            for _, size, places, _ in files.matches(numbers, length - 1):
                if size == length - 1:
                    shorter[places] = True
            begins = np.flatnonzero(shorter[:-1] & shorter[1:])
        return np.stack([numbers[begins + k] for k in range(length)], axis=1)

    def bucket(rows: np.ndarray) -> np.ndarray:
        return sequence_keys(rows) % np.uint64(buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers in number_blocks(batches):
            found = bucket(possible(numbers))
            yield blocks("buckets", found, np.ones((len(found), 1), np.int64), shards)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, shard, keys, counts in gathered(batches):
            if (enough := counts[:, 0] >= least).any():
                yield write_shard(folder, name, shard, keys[enough], counts[enough])

    written = together(texts.mapInArrow(count, SCHEMA), shards).mapInArrow(write, SCHEMA).collect()  # one short row a shard
    full = shard_files(texts.sparkSession, written, "buckets")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers in number_blocks(batches):
            rows = possible(numbers)
            own, back = np.unique(bucket(rows), return_inverse=True)
            rows = rows[(worker_arrays(full, shards, 1).find(own)[0] >= 0)[back]]
            rows = rows[np.lexsort(rows.T)]
            rows = rows[np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])[:len(rows)]]
            ends = pa.array(np.arange(len(rows) + 1) * length, pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(rows.reshape(-1)))], names=["words"])

    return staged(texts.mapInArrow(collect, "words array<long>").distinct(), "phrase-candidates")


def count_phrases(texts: DataFrame, tries: Tries, longest: int, shards: int) -> DataFrame:
    """``words, n``: how often each candidate occurs."""
    files = Tries(tries.files, tries.shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers in number_blocks(batches):
            found: dict[int, list[np.ndarray]] = {}
            for trie, _, _, rows in files.matches(numbers, longest):
                found.setdefault(trie, []).append(rows)
            for trie, rows in found.items():
                times = np.bincount(np.concatenate(rows))
                seen = np.flatnonzero(times)
                yield blocks("phrases", (seen + (trie << 32)).astype(np.uint64), times[seen][:, None], shards)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, keys, counts in gathered(batches):
            keys = keys.astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys >> 32), pa.array(keys & 0xFFFFFFFF), pa.array(counts[:, 0])],
                                             names=["trie", "row", "n"])

    summed = together(texts.mapInArrow(count, SCHEMA), shards).mapInArrow(add_up, "trie long, row long, n long")
    return summed.join(tries.phrases, ["trie", "row"]).select("words", "n")


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """``lang, words, n`` of every phrase of 1 to ``longest`` words with at least ``least`` occurrences; and ``lang, total`` words."""
    shards = shard_count(docs)
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    counted = staged(count_words(texts), "word-counts")
    totals = staged(counted.groupBy("lang").agg(F.sum("n").alias("total")), "word-totals")
    numbers, vocabulary = number_words(counted.where(F.col("n") >= least), shards)
    vocabulary = staged(vocabulary, "vocabulary")
    encoded = staged(as_numbers(texts, numbers), "word-numbers")

    words, candidates, tries = totals.agg(F.sum("total")).first()[0] or 0, None, None
    for length in range(2, longest + 1):
        longer = longer_candidates(encoded, tries, length, least, words, shards)
        candidates = longer if candidates is None else candidates.unionByName(longer)
        tries = build_tries(candidates, length)
    phrases = staged(count_phrases(encoded, tries, longest, shards).where(F.col("n") >= least), "phrase-counts")
    for k in range(longest):
        names = vocabulary.select(F.col("number").alias(f"number_{k}"), F.col("word").alias(f"word_{k}"), *["lang"][:k == 0])
        phrases = phrases.withColumn(f"number_{k}", F.get("words", k)).join(names, f"number_{k}", "left")
    spelled = phrases.select("lang", F.array_compact(F.array(*[f"word_{k}" for k in range(longest)])).alias("words"), "n")
    return staged(spelled.unionByName(vocabulary.select("lang", F.array("word").alias("words"), "n")), "phrases"), totals


def joined(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, covered_percent: int = 50, most: int = 2_000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the best ``most`` phrases of each language of ``docs`` (``lang, text``).

    ``a`` counts a phrase of 2 to ``longest`` words, at least ``least`` times;
    ``l`` and ``r`` count its two parts when cut where that scores lowest, the
    earliest such cut on ties; ``n`` counts the words of the language. The
    score is a * a / (l * r) in whole millionths. A phrase goes if a longer one
    that holds it has at least ``covered_percent`` of its count. Ties rank by
    count, then phrase. Rows without a language share the language ``und``;
    null texts count as empty; repeated rows count each time.
    """
    known, totals = frequent_phrases(docs, least, longest)
    phrases = known.where(F.size("words") > 1)
    counts = known.select("lang", joined(F.col("words")).alias("part"), F.col("n").alias("times"))

    cut = phrases.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.select("lang", joined(F.col("words")).alias("phrase"), "a", "k", joined(F.slice("words", F.lit(1), F.col("k"))).alias("first"),
                     joined(F.slice("words", F.col("k") + 1, F.size("words"))).alias("rest"))
    parts = cut.join(counts.withColumnsRenamed({"part": "first", "times": "l"}), ["lang", "first"]) \
               .join(counts.withColumnsRenamed({"part": "rest", "times": "r"}), ["lang", "rest"])
    a, l, r = (F.col(name).cast("decimal(18,0)") for name in "alr")
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a).cast("decimal(31,0)"), l * r)
    scored = parts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where(F.size("words") > 2).select(
        "lang", F.col("n").alias("longer"), "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
    inner = inner.select("lang", "longer", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("size") + 1), lambda at: joined(F.slice("words", at, F.col("size"))))).alias("phrase"))
    covering = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    left = scored.join(covering, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    rows = left.join(bounded(totals), "lang")

    # The best of each of many parts first, so that no task ranks all phrases of a language.
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= most)
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), F.col("cut.score").cast("long").alias("score"))
