"""The operators over the tables of a folder: each job is a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, decontamination, fill_in_middle, fingerprints, language_model, near_duplicates, phrases, private_data, quality,
               repeated_text, toxicity, urls)
from .tables import fold, staged, table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Texts that score at least this count as toxic.
TOXIC_FROM = 0.3
# Texts that score at least this are good enough to keep.
GOOD_FROM = 0.7


def vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """The multilingual byte-level vocabulary, from the folder that TOKENIZER_DIR names by default."""
    return bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and their decoding, as digests."""
    return bpe.round_trip_digests(table(spark, folder, "documents"), vocabulary())


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, by url rules and the trust of their hosts."""
    return urls.judge(table(spark, folder, "pages"), [
        urls.Rule("org", "/", "allow"),
        urls.Rule("example.org", "/es/", "block"),
        urls.Rule("example.org", "/en/1", "block"),
        urls.Rule("com", "/fr/", "allow"),
        urls.Rule("com", "/de/", "block"),
    ])


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.fingerprint_classes(table(spark, folder, "documents"))


def find_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by form and by context."""
    return private_data.span_digests(table(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned without the held-out quarter of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    scored = toxicity.fit(docs, labels.where(~held_out)).score(docs.select("doc_id", "text"))
    return scored.select("document.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How far the fingerprint of every document moves under an edit.

    For every twentieth id, ``n_near`` counts the documents whose fingerprints
    are as close to its own as a light edit leaves them, itself included; it is
    null for others.
    """
    marked = staged(fingerprints.edited_fingerprints(table(spark, folder, "documents")), "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.count("*").alias("documents"), F.max((F.col("doc_id") % 20 == 0)).alias("asked"))
    prints = staged(prints, "distinct-fingerprints")
    near = fingerprints.within_radius(prints, prints.where("asked")).join(prints.withColumnRenamed("fingerprint", "found"), "found")
    near = near.groupBy(F.col("query").alias("fingerprint")).agg(F.sum("documents").alias("n_near"))
    return marked.join(near, "fingerprint", "left").select(
        *marked.columns, F.when(F.col("doc_id") % 20 == 0, F.col("n_near")).alias("n_near"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is, learned without the held-out seventh of the documents."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = language_model.score(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the long strings that occur again."""
    return repeated_text.removal_digests(table(spark, folder, "documents"))


def rearrange_for_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut between lines into a fill-in-the-middle example, and restored from it."""
    return fill_in_middle.infilling_digests(table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, learned without the held-out quarter of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    scored = quality.fit(docs, labels.where(~held_out)).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two and three words that hold together most, by language."""
    return phrases.collocations(table(spark, folder, "documents"))
