"""Collocations against counts of every phrase in plain Python."""

import random
import re
from collections import Counter

import numpy as np

from vitrine.llm import phrases

rng = random.Random(23)
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def expected(rows, least, longest, covered, most):
    found, counts = [], {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(str.maketrans(UPPER, UPPER.lower()))):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                own.update(tuple(words[at:at + size]) for at in range(len(words) - size + 1))
    for lang, own in counts.items():
        frequent = {phrase: n for phrase, n in own.items() if len(phrase) > 1 and n >= least}
        inner = {(phrase[at:at + size], n) for phrase, n in frequent.items() for size in range(2, len(phrase))
                 for at in range(len(phrase) - size + 1)}
        dropped = {phrase for phrase, n in inner if 100 * n >= covered * own[phrase]}
        rows = []
        for phrase, n in frequent.items():
            if phrase not in dropped:
                score, cut = min((10**6 * n * n // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
                rows.append((-score, -n, " ".join(phrase).encode(), own[phrase[:cut]], own[phrase[cut:]]))
        total = sum(n for phrase, n in own.items() if len(phrase) == 1)
        found += [(lang, rank, phrase.decode(), -n, left, right, total, -score)
                  for rank, (score, n, phrase, left, right) in enumerate(sorted(rows)[:most], 1)]
    return sorted(found)


def test_phrases_equal_plain_counts(spark):
    words = ["the", "The", "of", "New", "York", "city", "straße", "😀", "a\x1cb", "x", "hapax", "O'Hare"]
    rows = [(rng.choice(("en", "de", None)), "".join(rng.choice(words) + rng.choice((" ", " ", "  ", "\t", ", ", ".\n", "\x0b"))
                                                      for _ in range(rng.randint(0, 60)))) for _ in range(200)]
    rows += [("en", None), ("en", ""), ("fr", " \t."), rows[0], rows[0], ("en", "New York " * 4_000)]
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, text string, n int, rank int").repartition(3)
    for least, longest, most in ((10, 3, 2_000), (3, 4, 25), (2, 2, 5)):
        found = sorted(map(tuple, phrases.collocations(docs, least, longest, 50, most).collect()))
        assert found == expected(rows, least, longest, 50, most) and found


def test_every_phrase_and_no_other_leads_through_the_double_array():
    rows = {tuple(rng.choices((1, 2, 255, 256, 257, 70_000, 1 << 24), k=3)) for _ in range(150)} | {(5, k, 0) for k in range(1, 3_000)}
    rows |= {(*row[:2], 0) for row in rows}
    listed = np.array(sorted(rows, key=lambda row: rng.random()))
    base, check, phrase = phrases.double_array(listed)

    def walk(row):
        state = 0
        for digit in b"".join(int(number).to_bytes(4) for number in row if number):
            state, before = base[state] + digit, state
            if check[state] != before:
                return 0
        return phrase[state]

    assert [walk(row) for row in listed] == list(range(1, len(listed) + 1))
    assert not any(walk(row) for row in ((5, 3_000, 0), (5, 0, 0), (9, 9, 9), (1 << 24, 1 << 25, 0)))


def test_empty_tables_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
