"""Jobs that report rebate leakage on invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebatescope.operators import leakage as ops
from rebatescope.sources.tables import Tables


def top_leakage_lines(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Which invoice lines lost the most rebate money, and why (the four leakage rules)."""
    t = Tables(spark, tables_dir)
    return ops.top_leakage_lines(t.rebate_invoices, t.drugs, k=k)
