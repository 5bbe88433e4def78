"""Corpus preparation: clean a table of documents step by step and encode what remains.

Each stage takes (spark, docs, data_dir) and returns a table, which is written
before the next stage reads it. All stages but the last return the columns of
`documents` unchanged. Rows with null or empty texts are not toxic and hold no
benchmark passage; one of them stays after exact de-duplication. Ids may be null
or repeat, and further columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import bpe, decontamination, exact_dedup, ngram_join, toxicity
from meterflow.llm.queries import tokenizer_path
from meterflow.llm.storage import RunFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled toxic more than the others."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.drop_toxic(spark, docs, toxicity.fit(spark, docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return exact_dedup.drop_copies(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by sharing 80 % of their five-word runs."""
    return ngram_join.drop_similar(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.drop_leaks(spark, docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each remaining document and the text that they decode to."""
    encoded = bpe.encode_documents(spark, docs, tokenizer_path("byte_bpe_50k.json"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored before the next begins."""
    folder = RunFolder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        docs = folder.store(stage(spark, docs, data_dir), f"{number}-{name}")
    return docs
