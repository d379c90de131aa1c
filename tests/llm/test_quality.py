"""Quality scores on held-out texts, and odd inputs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import quality

rng = random.Random(3)
WORDS = ["".join(rng.choices("abcdeghilmnoprstu", k=rng.randint(2, 8))) for _ in range(400)]


def text(good, words=60):
    """Made-up prose, or the same kind of words with junk behind each."""
    return " ".join(word if good else word + rng.choice(("$$$", "%%%")) for word in rng.choices(WORDS, k=words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, text(i % 4 != 0), int(i % 4 != 0), 0.0) for i in range(800)]
    rows += [(-1, None, None, 0.0), (-2, "", None, 0.0), (-3, text(True, 30_000), None, 0.0), rows[1]]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, score double").repartition(3)


def test_held_out_texts_are_told_apart(labelled):
    model = quality.fit(labelled, labelled.select("doc_id", "quality").where("doc_id % 5 != 0"))
    found = model.score(labelled).collect()
    scores = {row.doc_id: row.score for row in found}
    assert len(found) == 804 and all(0 <= score <= 1 for score in scores.values())
    assert np.mean([(scores[i] >= 0.7) == (i % 4 != 0) for i in range(0, 800, 5)]) > 0.97
    assert scores[-1] == scores[-2] and scores[-3] > 0.7


def test_held_out_labels_change_no_score(labelled):
    kept = labelled.select("doc_id", "quality").where("doc_id % 5 != 0")
    turned = labelled.select("doc_id", (1 - F.col("quality")).alias("quality")).where("doc_id % 5 = 0")
    every = kept.unionByName(turned)
    first, second = (quality.fit(labelled, labels.where("doc_id % 5 != 0")).score(labelled) for labels in (kept, every))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_too_few_labels(labelled):
    def scores(labels):
        return {row.score for row in quality.fit(labelled, labels).score(labelled.where("doc_id IN (1, 4)")).collect()}

    none = labelled.select("doc_id", "quality").limit(0)
    assert scores(none) == {0.5}
    one_class = scores(labelled.select("doc_id", "quality").where("quality = 1"))
    assert len(one_class) == 1 and one_class.pop() > 0.9
    few = quality.fit(labelled, labelled.select("doc_id", "quality").where("doc_id < 12")).score(labelled.where("doc_id IN (1, 4)"))
    assert few.count() == 3
    assert quality.fit(labelled.limit(0), none).score(labelled.limit(0)).count() == 0
