"""Prepares a document corpus for language-model training.

Each stage works on all documents that the one before it kept, written as
Parquet in between, so that a lost executor never costs more than one stage.
The table set's ``labels`` teach the first stage what toxic means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatescope.llm import exact_dedup, ngram_join, packing, secret_scan, toxicity
from rebatescope.sources.workspace import store


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the language models call toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each equal text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each family of near copies."""
    return ngram_join.keep_one_per_family(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks passwords, keys and tokens; every document stays."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places every document in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("mask_secrets", mask_secrets),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table set's documents: which piece of which document lies where in which sequence."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
