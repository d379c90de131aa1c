"""From raw documents to training tokens, one written table after another.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables
of labels and benchmark items, and returns a DataFrame. :func:`run` writes it
as Parquet to the shared working folder and hands the written table on, so an
interrupted run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import bpe, decontamination, near_duplicates, private_data, toxicity
from vitrine.llm.jobs import TOXIC_FROM, vocabulary
from vitrine.llm.tables import staged, table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.without_toxic(docs, table(spark, folder, "labels"), TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.without_passages(docs, table(spark, folder, "benchmark"))


def redact_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return private_data.redacted(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return bpe.encoded_documents(docs, vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("private_data", redact_private_data),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the tokens of the documents that stay."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
