"""Quality scores by compression: a text is good if good texts help to compress it.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad. Every text is compressed with both. How much smaller the
first makes it, relative to its own size, is turned into a probability by a
logistic curve fitted on labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import staged

# Texts are compressed piece by piece: within a long one, its own repeats would soon help more than a dictionary.
PIECE_BYTES = 1024
DICTIONARY_BYTES = 1 << 18
LEVEL = 3


def pieces(text: str | None) -> list[bytes]:
    octets = (text or "").encode()
    return [octets[start:start + PIECE_BYTES] for start in range(0, len(octets), PIECE_BYTES)]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train one."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


class Compressors:
    """Compressed sizes of texts with the dictionary of bad and that of good texts."""

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        import zstandard

        self.both = []
        for content in dictionaries:
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            self.both.append(zstandard.ZstdCompressor(
                dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False))

    def difference(self, text: str | None) -> float:
        """By what share of the text good texts help more than bad ones; 0 for an empty text."""
        cut = pieces(text)
        bad, good = (sum(len(one.compress(piece)) for piece in cut) for one in self.both)
        return (bad - good) / max(1, sum(map(len, cut)))


@lru_cache(maxsize=2)
def worker_compressors(dictionaries: tuple[bytes, bytes]) -> Compressors:
    return Compressors(dictionaries)


def fit_curve(differences: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits best.

    The targets stay a little away from 0 and 1, the further the fewer texts a
    class has, so that the curve stays finite where the classes don't overlap.
    """
    n_good, n_bad = good.sum(), len(good) - good.sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    inputs = np.stack([differences * 10, np.ones(len(good))], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curvature = inputs.T @ (inputs * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, inputs.T @ (target - p) - 1e-3 * weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0] * 10), float(weights[1])


@dataclass(frozen=True)
class QualityModel:
    """``slope`` and ``offset`` of the curve over the compressed-size difference; without dictionaries that is 0."""

    dictionaries: tuple[bytes, bytes] | None
    slope: float
    offset: float

    def differences(self, docs: DataFrame) -> DataFrame:
        """``docs`` with the column ``difference``."""
        if self.dictionaries is None:
            return docs.withColumn("difference", F.lit(0.0))
        shipped = docs.sparkSession.sparkContext.broadcast(self.dictionaries)

        @F.pandas_udf("double")
        def difference(texts: pd.Series) -> pd.Series:
            return texts.map(worker_compressors(shipped.value).difference).astype(float)

        return docs.withColumn("difference", difference("text"))

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id, score``: the probability that the ``text`` of each row is good.

        Null texts count as empty. Both get what the curve gives for no
        difference. Repeated rows stay and score alike.
        """
        raised = self.differences(docs.select("doc_id", "text"))
        return raised.select("doc_id", (1 / (1 + F.exp(-(F.col("difference") * self.slope + self.offset)))).alias("score"))


def sample_pieces(labelled: DataFrame, most: int) -> tuple[list[bytes], list[bytes]]:
    """At most ``most`` pieces of bad texts and as many of good ones, picked by a hash."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(good, piece) for good, text in zip(*(column.to_pylist() for column in batch.columns)) for piece in pieces(text)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[0] for row in found], pa.int32()), pa.array([row[1] for row in found], pa.binary())], names=["good", "piece"])

    cuts = labelled.select("good", "text").mapInArrow(cut, "good int, piece binary")
    return tuple([bytes(row.piece) for row in cuts.where(F.col("good") == good).orderBy(F.xxhash64("piece"), "piece").limit(most).collect()]
                 for good in (0, 1))


def fit(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000, most_pieces: int = 20_000) -> QualityModel:
    """Learns from at most ``most_labels`` rows of ``labels`` (``doc_id, quality``), picked by a hash of the id.

    The dictionaries are built from at most ``most_pieces`` kilobyte pieces of
    each class. Rows without a label or a document are left out, repeated texts
    count once and are good if any copy is. Of three texts of a class, two go
    to its dictionary and one to the curve. Where a class has no text at all,
    every text scores the share of good ones, or 0.5 where there are no labels.
    """
    picked = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("quality").cast("int")).alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
    distinct = staged(texts.groupBy(F.xxhash64("text").alias("row")).agg(
        F.max("good").alias("good"), F.first("text").alias("text")), "labelled-texts")
    place = F.row_number().over(Window.partitionBy("good").orderBy("row"))
    dealt = distinct.join(F.broadcast(distinct.select("row", (place % 3 == 0).alias("for_curve"))), "row")
    samples = sample_pieces(dealt.where("NOT for_curve"), most_pieces)
    if not all(samples):
        share = distinct.agg((F.sum("good") + 1) / (F.count("*") + 2)).first()[0] or 0.5
        return QualityModel(None, 0.0, float(np.log(share / (1 - share))))

    model = QualityModel(tuple(map(build_dictionary, samples)), 0.0, 0.0)
    measured = model.differences(dealt.where("for_curve")).select("difference", "good").toPandas()
    slope, offset = fit_curve(measured["difference"].to_numpy(float), measured["good"].to_numpy(bool))
    return QualityModel(model.dictionaries, slope, offset)
