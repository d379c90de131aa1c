"""Fill-in-the-middle outputs against a plain cut of the same texts."""

import hashlib
import random
import re

import numpy as np
import pytest

from vitrine.llm import fill_in_middle as fim

rng = random.Random(11)
DOCS = "doc_id long, text string, form string, n int"  # the last two clash with names in the result
UNITS = {"lines": r"[^\n]*\n|[^\n]+", "words": r"\s*\S+|\s+$", "characters": r"(?s)."}
TEXTS = [None, "", "\n", "\n\n", "one line", "a\nb\r\nc", "ends\n", " \t ", "é😀\n x  y\n\nz", "holds <S> itself\nand more",
         "x\n" * 5_000, "word " * 3_000] + ["".join(rng.choices("ab \nß😀", k=rng.randint(1, 200))) for _ in range(150)]


def test_ranks_equal_counts():
    symbols = np.array([rng.randrange(4) for _ in range(1_000)], np.uint8)
    matrix = fim.WaveletMatrix(symbols, 2)
    starts, ends = np.sort(np.random.default_rng(1).integers(0, 1_001, (2, 500)), axis=0)
    for symbol in range(4):
        assert matrix.count(symbol, starts, ends).tolist() == [int((symbols[a:b] == symbol).sum()) for a, b in zip(starts, ends)]


@pytest.mark.parametrize("unit", UNITS)
def test_cuts_equal_a_plain_split_and_texts_come_back(spark, unit):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)] + [(None, "no id\nhere", "x", 1), (4, TEXTS[4], "x", 1)]
    made = fim.rearranged(spark.createDataFrame(rows, DOCS).repartition(3), unit)
    found = made.withColumn("back", fim.restored(made["output"], made["form"])).collect()
    assert len(found) == len(rows) and {row.form for row in found} == {"plain", "psm", "spm"}
    text_of = {row[0]: row[1] or "" for row in rows}
    for row in found:
        text = text_of[row.doc_id]
        units = re.findall(UNITS[unit], text)
        assert "".join(units) == text and (row.n, row.back) == (len(units), text)
        digest = hashlib.sha256(f"7:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        first, second = sorted(int(digest[k:k + 8], 16) % (len(units) + 1) for k in (0, 8))
        if row.form == "plain":
            assert (not text or "<S>" in text) and row.output == text and row.prefix_chars is None
        else:
            assert (row.prefix_chars, row.middle_chars) == (len("".join(units[:first])), len("".join(units[first:second])))
            assert row.output.endswith("<M>" + "".join(units[first:second]))


def test_share_of_plain_texts_and_unusable_sentinels(spark):
    docs = spark.createDataFrame([(i, "a\nb\nc") for i in range(400)], "doc_id long, text string")
    assert 60 < fim.rearranged(docs, percent=75).where("form = 'plain'").count() < 140
    for sentinels in (("<P>", "<P>", "<M>"), ("aba", "<S>", "<M>"), ("", "<S>", "<M>")):
        with pytest.raises(ValueError):
            fim.rearranged(docs, sentinels=sentinels)
    assert fim.infilling_digests(docs.limit(0)).count() == 0
