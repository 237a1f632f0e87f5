"""Prepare a document corpus for training: filter, deduplicate, redact, mix and pack.

Each stage takes the Spark session, the documents and the folder of the tables,
and works on all that the stage before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bucketry.llm import credentials, decision_list, mixing, near_copies, packing
from bucketry.llm.storage import stash


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fixed limits or learned rules reject."""
    return decision_list.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Groups are linked at a similarity of 0.8 of five-word runs.
    """
    return near_copies.drop_near_copies(docs, width=5, least=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank out credentials in the texts."""
    return credentials.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop and repeat documents so that the sources reach their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the tokenized documents into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of ``sf_dir``, each result written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
