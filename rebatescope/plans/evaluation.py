"""Evaluation jobs: how well a ranking of invoice lines finds the labelled defects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebatescope.operators import evaluation as ops
from rebatescope.sources.tables import Tables


def _scored(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    return ops.scored_lines(t.rebate_invoices, t.anomaly_labels)


def queue_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of the gap ranking at several queue depths."""
    return ops.precision_recall_at_k(_scored(spark, tables_dir))


def dollars_captured(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled defect dollars captured in the top k of the gap ranking."""
    return ops.dollars_at_k(_scored(spark, tables_dir))


def detection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detected, false-positive and missed counts at several queue depths."""
    return ops.detection_summary(_scored(spark, tables_dir))


def detection_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits and labelled impact by anomaly type in the top 50 of the gap ranking."""
    t = Tables(spark, tables_dir)
    return ops.detection_by_type(ops.scored_lines(t.rebate_invoices, t.anomaly_labels), t.anomaly_labels)


def ranking_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average precision, ROC and PR areas, top-decile lift and dollars of the gap ranking."""
    return ops.ranking_curves(_scored(spark, tables_dir))
