"""The corpus operators applied to whole tables of a data folder; each query takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import (
    bpe,
    decontamination,
    exact_dedup,
    language_model,
    ngram_join,
    quality,
    repeated_passages,
    token_records,
    toxicity,
    warc,
)


def tokenizer_path(name: str) -> str:
    """A tokenizer description in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int, fold: int = 0):
    """Rows kept from training, chosen by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """(doc_id, label) of the rows that may be learned from."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.filter(~held_out(5)).select("doc_id", F.col(column).alias("label"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = toxicity.fit(spark, docs, training_labels(spark, data_dir, "toxic"))
    scores = toxicity.score_toxicity(spark, docs, model)
    return scores.select(
        "doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = quality.fit(docs, training_labels(spark, data_dir, "quality"))
    scores = quality.score_quality(spark, docs, model)
    return scores.select(
        "doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every text, white space aside."""
    return exact_dedup.exact_copies(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))


# What `exact_copies` returns.
EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS bare
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY bare ORDER BY points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       row_number() OVER (PARTITION BY bare ORDER BY points DESC, doc_id) = 1 AS kept,
       sha256(bare) AS text_sha256
FROM texts
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    encoded = bpe.encode_documents(spark, docs, tokenizer_path("byte_bpe_50k.json"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in the written token stream, read back from the record files."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    manifest = token_records.write_token_records(spark, docs, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_records.read_token_records(manifest).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record, read back from the archives written of them."""
    manifest = warc.write_warc(spark, spark.read.parquet(f"{data_dir}/pages.parquet"))
    return warc.read_warc(manifest).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word runs."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return ngram_join.similar_documents(spark, docs, words=4, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark passages."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return decontamination.benchmark_leaks(spark, docs, benchmark)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a language model finds each document; one seventh of them is kept from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = language_model.fit(spark, docs.filter(~held_out(7, 2)))
    scores = language_model.score_texts(spark, docs, model)
    return scores.select(
        "doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def passages_in_several_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents share, at least 80 % of them."""
    return repeated_passages.repeated_passages(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
