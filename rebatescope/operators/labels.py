"""Matching invoice lines to labelled defects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatescope.functions.keys import channel_key


def line_label_matches(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Per invoice line that some label matches: ``label_count`` and summed ``label_impact``.

    A label matches a line with the same ndc11, client_id and quarter when its
    channel is empty or equals the line's (trimmed, case-insensitive). Labels
    with an empty NDC never match. Only matching lines are returned, so the
    result is as small as the label table allows and joins back cheaply.
    """
    lab = labels.where(F.col("ndc11") != "").select(
        F.col("ndc11").alias("_l_ndc"), F.col("client_id").alias("_l_client"), F.col("quarter").alias("_l_quarter"),
        channel_key(F.coalesce(F.col("channel"), F.lit(""))).alias("_l_channel"), "estimated_impact")
    keys = lines.select("invoice_id", "ndc11", "client_id", "invoice_quarter", channel_key("channel").alias("_channel"))
    cond = ((keys.ndc11 == lab._l_ndc) & (keys.client_id == lab._l_client) & (keys.invoice_quarter == lab._l_quarter)
            & ((lab._l_channel == "") | (lab._l_channel == keys._channel)))
    return (keys.join(lab, cond).groupBy("invoice_id")
            .agg(F.count(F.lit(1)).alias("label_count"), F.sum("estimated_impact").alias("label_impact")))


def with_label_hits(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds ``is_hit`` and ``label_impact`` (0 for non-hits) to invoice lines."""
    m = line_label_matches(lines, labels)
    return (lines.join(m, "invoice_id", "left")
            .withColumn("is_hit", F.col("label_count").isNotNull())
            .withColumn("label_impact", F.coalesce(F.col("label_impact"), F.lit(0.0)))
            .drop("label_count"))
