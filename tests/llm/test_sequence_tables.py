"""Counts of word sequences against plain Python."""

import math
import re
from collections import Counter

import numpy as np

from vitrine.llm import language_model, sequence_tables
from vitrine.llm.hash_arrays import Shard


def test_blocks_and_tables_give_back_every_count(tmp_path):
    random, shards = np.random.default_rng(7), 3
    ids = np.minimum(random.zipf(1.3, (20_000, 2)), 70_000)
    counts = np.stack([np.ones(len(ids), np.int64), random.integers(0, 1 << 40, len(ids))], axis=1)
    wanted = {}
    for row, (n, weight) in zip(map(tuple, ids.tolist()), counts.tolist()):
        wanted[row] = (wanted.get(row, (0, 0))[0] + n, wanted.get(row, (0, 0))[1] + weight)

    halves = [sequence_tables.sequence_blocks(ids[part], counts[part], shards) for part in (slice(0, 9_000), slice(9_000, None))]
    rows = sorted((row for half in halves for row in half.to_pylist()), key=lambda row: row["shard"])
    report = {"name": "report", "keys": None}
    told, files, found = [], [], {}
    batches = [type("Batch", (), {"to_pylist": lambda self: [*rows, report]})()]
    for shard, keys, whole, sums in sequence_tables.whole_shards(batches, told):
        found |= dict(zip(map(tuple, whole.tolist()), map(tuple, sums.tolist())))
        row = sequence_tables.write_table(str(tmp_path), "pairs", shard, keys, sums)
        files.append(Shard(row["shard"], row["path"], row["rows"], row["kind"]))
    assert found == wanted and told == [report]

    table = sequence_tables.SequenceTable(tuple(files), shards, 2)
    asked = np.concatenate([ids[:5_000], ids[:5_000] + 100_000])  # the second half is in no table
    assert list(map(tuple, table.find(sequence_tables.sequence_keys(asked)).tolist())) == [wanted.get(row, (0, 0)) for row in map(tuple, asked.tolist())]


def test_one_sequence_makes_a_table(tmp_path):
    ids, counts = np.array([[5, 6, 7]]), np.array([[3]])
    keys = sequence_tables.sequence_keys(ids)
    row = sequence_tables.write_table(str(tmp_path), "one", 0, keys, counts)
    table = sequence_tables.SequenceTable((Shard(0, row["path"], 1, row["kind"]),), 1, 1)
    assert table.find(np.array([keys[0], keys[0] + np.uint64(1)])).tolist() == [[3], [0]]


def test_word_counts_and_base_scores_of_odd_texts(spark):
    texts = ["the cat\tsat", "The CAT \n\n ran", None, "", "  ", "ÉTÉ été", "cat " * 3_000, "no break the", "the cat\tsat"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def tokens(text):
        lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]

    counts = Counter(token for text in texts[:6] for token in tokens(text))
    total = sum(counts.values())
    scored = language_model.score(docs, docs.where("doc_id < 6")).collect()
    assert len(scored) == len(texts)
    for row in scored:
        own = tokens(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(token in counts for token in own), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in own), rel_tol=1e-9)
        assert row.score < 0


def test_nothing_to_learn_from_still_scores(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    scored = language_model.score(docs, docs.where("false")).collect()
    assert {(row.doc_id, row.n_tokens, row.n_known, row.train_tokens) for row in scored} == {(1, 3, 0, 0), (2, 1, 0, 0)}
