"""Exact de-duplication of documents with a two-pass Bloom filter.

The first pass marks filter positions that at least two texts hit. The second
pass tests every row: a text that misses is certainly unique and passes
straight through, and only the possibly repeated rows are shuffled and grouped
by their SHA-256. Everything runs on built-in functions.

Defined results: a null text counts as empty, and empty texts are copies of
each other. Of equal texts the row with the largest id stays (a null id only
if all are null). Rows that repeat both id and text share one decision in
:func:`copy_groups`; :func:`drop_copies` returns one of them. An empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatescope.llm import bloom


def _flagged(rows: DataFrame) -> DataFrame:
    """Rows with ``sha`` and ``key``, plus ``maybe``: whether the text can occur twice."""
    slots = bloom.slots_for(rows.count())
    return bloom.probe(rows, bloom.build(rows, slots, times=2), slots)


def _with_digest(docs: DataFrame, text_col: str, *columns) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(*columns, F.sha2(text, 256).alias("sha"), F.xxhash64(text).alias("key"))


def _groups(repeated: DataFrame) -> DataFrame:
    return repeated.groupBy("sha").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    rows = _flagged(_with_digest(docs, text_col, F.col(id_col).alias("id")))
    unique = rows.where(~F.col("maybe")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), "sha")
    repeated = rows.where("maybe").select("id", "sha")
    grouped = repeated.join(_groups(repeated), "sha").select("id", "keep_id", "group_size", "sha")
    return unique.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies, all columns unchanged."""
    rows = _flagged(_with_digest(docs, text_col, F.struct("*").alias("row"), F.col(id_col).alias("id")))
    repeated = rows.where("maybe")
    kept = (repeated.join(_groups(repeated.select("id", "sha")), "sha")
                    .where(F.col("id").eqNullSafe(F.col("keep_id")))
                    .dropDuplicates(["sha"]))
    return rows.where(~F.col("maybe")).select("row").unionByName(kept.select("row")).select("row.*")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies of another, and which row of each group stays."""
    return copy_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
