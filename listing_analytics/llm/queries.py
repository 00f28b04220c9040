"""Each operator applied to a folder of tables: functions of (spark, path) with production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.llm import (byte_bpe, metric_tree, near_duplicates, packing, quality_classifier, quality_rules, repeated_spans,
                                   repeated_windows, toxic_passages, url_rules)

#: Rules for the web pages: verdict, then host and path.
PAGE_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, from ``folder`` or the folder that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def byte_bpe_round_trip(spark: SparkSession, path: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the bytes they decode to."""
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode(_table(spark, path, "documents"), vocabulary, decoded=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Which documents to keep by weakly supervised quality rules."""
    return quality_rules.judge(_table(spark, path, "documents"))


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """How likely each document is toxic, from its significant toxic passages."""
    return toxic_passages.score(_table(spark, path, "documents"), _table(spark, path, "labels"))


def page_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Whether each web page's address is allowed or blocked, and by which rule."""
    return url_rules.judge(_table(spark, path, "pages"), PAGE_RULES)


def quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """How likely each document is of good quality, from its text statistics."""
    return quality_classifier.score(_table(spark, path, "documents"), _table(spark, path, "labels"))


def packed_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2048."""
    return packing.pack_documents(_table(spark, path, "documents"), tokenizer_file("word_bpe_49k.json").decode())


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The 20 vectors with the highest integer inner product for every twentieth vector."""
    vectors = metric_tree.usable(_table(spark, path, "embeddings"))
    return metric_tree.top_k(vectors, F.col("vec_id") % 20 == 0)


def near_duplicate_groups(spark: SparkSession, path: str) -> DataFrame:
    """Every document's group of near-copies, by shingles of four words."""
    return near_duplicates.near_duplicate_groups(_table(spark, path, "documents"), shingle_words=4)


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur more than once."""
    return repeated_spans.removal_report(_table(spark, path, "documents"))


def later_passages(spark: SparkSession, path: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document has."""
    return repeated_windows.remove_repeated(_table(spark, path, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
