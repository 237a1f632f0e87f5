"""The operators applied to the tables of a folder.

Each query takes a Spark session and the folder with the tables, reads whole
tables and whole texts, and returns one row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.llm import (alignment, credentials, decision_list, mixing, near_copies, packing, personal_data,
                          rule_ensemble, text_search, vector_search, warc)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with a digest of those that stand by themselves."""
    found = credentials.scan(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*credentials.BASE))
    return found.select("doc_id", *[_count(F.col("spans"), k).alias(f"n_{k}") for k in credentials.BASE],
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
                        (F.size("spans") - F.size(base)).cast("long").alias("n_linked"))


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with a digest of what the fixed patterns find."""
    found = personal_data.scan(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    return found.select("doc_id", *[_count(base, k).alias(f"n_{k}") for k in personal_data.KINDS],
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
                        (F.size("spans") - F.size(base)).cast("long").alias("n_added"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    return warc.read_archives(spark, warc.write_archives(_table(spark, folder, "pages")))


def _held_out(doc_id: str) -> Column:
    """A third of the documents, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    labels = _table(spark, folder, "labels").where(~_held_out("doc_id"))
    scored = rule_ensemble.score(_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document, and whether fixed limits and learned rules keep it."""
    judged = decision_list.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[f"stats.{c}" for c in counts], "base_failed", "kept", "rule")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.group_near_copies(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixing.mix(_table(spark, folder, "documents"))[0].select(
        "doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(_table(spark, folder, "documents"), tokenizer)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner products for every twentieth vector."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer match in every document."""
    names = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    return alignment.align_tokenizers(_table(spark, folder, "documents"),
                                      *[os.path.join(os.environ["TOKENIZER_DIR"], n) for n in names])


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by weighted terms."""
    return text_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
