"""A corpus prepared for training: junk and copies go, repeated passages are cut, the rest is packed.

Each stage takes all documents that the one before kept and returns the columns of
the ``documents`` table; the last returns where every piece of a document lies in the
token sequences. ``run`` writes each stage's result under the shared checkpoint
folder and reads it again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.llm import near_duplicates, packing, quality_classifier, quality_rules, repeated_spans
from listing_analytics.llm.queries import tokenizer_file
from listing_analytics.session import checkpoint_dir, new_run_id


def drop_rejected_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighed quality rules take for clean."""
    return quality_rules.keep_clean(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones among them, takes for good."""
    return quality_classifier.keep_good(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return near_duplicates.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur more than once, and with their new length."""
    return repeated_spans.remove_repeated(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of each document lies in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json").decode())


STAGES = [
    ("quality_rules", drop_rejected_by_rules),
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the last one's result."""
    folder = f"{checkpoint_dir(spark)}/corpus_pipeline/{new_run_id()}"
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
