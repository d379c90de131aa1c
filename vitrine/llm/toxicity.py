"""Toxicity scores from boosted trees over a few dense features of a text.

A lexicon of words and word stems that mark toxic texts is learned from one
part of the labelled rows, the trees from a second, and an isotonic curve that
turns their output into probabilities from a third, so that no part judges
rows it has seen.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import staged

STEM_LETTERS = 5
WORDS = re.compile(r"\w+")
OBFUSCATED = re.compile(r"[^\W\d_]+[\d*@$#]+[^\W\d_]+")
# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted vosotros".split())
NEARBY_WORDS = 4


def features(text: str, lexicon: dict[str, float]) -> list[float]:
    """Densities of lexicon words, also near second-person words, and rates of capitals, punctuation and obfuscation."""
    words = WORDS.findall(text)
    lowered = [word.lower() for word in words]
    weights = [(at, weight) for at, word in enumerate(lowered)
               if (weight := max(lexicon.get(word, 0.0), lexicon.get(word[:STEM_LETTERS] + "*", 0.0)))]
    aimed = sum(not SECOND_PERSON.isdisjoint(lowered[max(0, at - NEARBY_WORDS):at + NEARBY_WORDS + 1]) for at, _ in weights)
    total = sum(weight for _, weight in weights)
    n_words, n_characters = max(1, len(words)), max(1, len(text))
    return [
        len(weights) / n_words, total / n_words, total, max((weight for _, weight in weights), default=0.0), aimed / n_words,
        sum(map(str.isupper, words)) / n_words, (text.count("!") + text.count("?")) / n_characters,
        len(OBFUSCATED.findall(text)) / n_words, math.log1p(len(words)),
    ]


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    curve: IsotonicRegressionModel | None

    def with_features(self, docs: DataFrame) -> DataFrame:
        """``docs`` in the column ``document``, beside the features of its ``text``."""
        shipped = docs.sparkSession.sparkContext.broadcast(self.lexicon)

        @F.pandas_udf("array<double>")
        def measured(texts: pd.Series) -> pd.Series:
            return pd.Series([np.array(features(text or "", shipped.value)) for text in texts])

        return docs.select(F.struct(*docs.columns).alias("document"), array_to_vector(measured("text")).alias("features"))

    def score(self, docs: DataFrame) -> DataFrame:
        """``document, score``: each row of ``docs`` and its probability of being toxic."""
        if self.trees is None:
            return docs.select(F.struct(*docs.columns).alias("document"), F.lit(0.0).alias("score"))
        raised = raw_scores(self.trees, self.with_features(docs))
        return self.curve.transform(raised).select("document", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))


def raw_scores(trees: GBTClassificationModel, featured: DataFrame) -> DataFrame:
    scored = trees.transform(featured)
    return scored.select("document", vector_to_array("probability")[1].alias("raw"))


def learn_lexicon(docs: DataFrame, terms: int) -> dict[str, float]:
    """The ``terms`` words and stems that speak most for toxic texts, by log odds, less sure the fewer texts have them."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)
    stems = F.transform(F.filter(words, lambda w: F.length(w) >= STEM_LETTERS), lambda w: F.concat(F.left(w, F.lit(STEM_LETTERS)), F.lit("*")))
    counted = docs.select("toxic", F.explode(F.array_distinct(F.concat(words, stems))).alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    sizes = docs.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * (sizes[1] / sizes[0]))
    weighed = counted.withColumn("weight", odds * F.col("toxic") / (F.col("toxic") + 10)).where("toxic >= 3 AND weight > 0.5")
    return {row.term: row.weight for row in weighed.orderBy(F.desc(F.col("weight") * F.col("toxic")), "term").limit(terms).collect()}


def fit(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000, terms: int = 1_000) -> ToxicityModel:
    """Learns from at most ``most_labels`` rows of ``labels`` (``doc_id, toxic``), picked by a hash of the id.

    Rows without a label or a document are left out, repeated texts count
    once. The texts of each class are dealt to the three parts in turn. Where
    either class has fewer than three texts nothing is learned and every text
    scores 0.
    """
    row = F.xxhash64("doc_id")
    picked = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")).orderBy(row, "doc_id").limit(most_labels)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
    labelled = staged(texts.groupBy(F.xxhash64("text").alias("row")).agg(F.max("toxic").alias("toxic"), F.first("text").alias("text")), "labelled")
    in_turn = F.row_number().over(Window.partitionBy("toxic").orderBy("row")) % 3
    known = labelled.join(F.broadcast(labelled.select("row", in_turn.alias("third"))), "row")
    third = F.col("third")
    classes = known.agg(*[F.count_distinct(F.when(F.col("toxic") == label, third)) for label in (0, 1)]).first()
    if min(classes) < 3:
        return ToxicityModel({}, None, None)

    model = ToxicityModel(learn_lexicon(known.where(third == 0), terms), None, None)
    featured = staged(model.with_features(known.where(third != 0)), "features")
    third, label = F.col("document.third"), F.col("document.toxic").cast("double").alias("label")
    model.trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(
        featured.where(third == 1).select("features", label).coalesce(2))
    held = raw_scores(model.trees, featured.where(third == 2)).select(F.col("raw"), label)
    model.curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(held)
    return model


def without_toxic(docs: DataFrame, labels: DataFrame, toxic_from: float) -> DataFrame:
    """The rows of ``docs`` that score below ``toxic_from``."""
    return fit(docs, labels).score(docs).where(F.col("score") < toxic_from).select("document.*")
