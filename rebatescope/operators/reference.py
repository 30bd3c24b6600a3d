"""Lookups over the slowly changing reference tables (drugs, prices, formularies)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rebatescope.operators.common import keep_last


def latest_drugs(drugs: DataFrame) -> DataFrame:
    """One row per NDC: its version with the latest ``effective_date_start``."""
    return keep_last(drugs, ["ndc11"], ["effective_date_start"])


def drug_profile(drugs: DataFrame) -> DataFrame:
    """Per NDC: latest-version attributes, earliest launch and the discontinuation date.

    ``last_end`` is the latest end date when every version has one (the NDC is
    discontinued), else null.
    """
    latest = latest_drugs(drugs)
    spans = drugs.groupBy("ndc11").agg(
        F.min("launch_date").alias("first_launch"),
        F.when(F.count("effective_date_end") == F.count(F.lit(1)), F.max("effective_date_end")).alias("last_end"))
    return latest.join(spans, "ndc11")


def known_ndcs(drugs: DataFrame) -> DataFrame:
    """Distinct NDCs of the drug master, as stored."""
    return drugs.select("ndc11").where(F.col("ndc11").isNotNull()).distinct()
