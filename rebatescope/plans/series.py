"""Jobs over product-client rebate series and peer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebatescope.operators import series as ops
from rebatescope.sources.tables import Tables


def trailing_median_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Realization against the median of the four quarters before it."""
    return ops.trailing_median_change(Tables(spark, tables_dir).rebate_invoices)


def period_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter-over-quarter and year-over-year change in paid rebate."""
    return ops.period_change(Tables(spark, tables_dir).rebate_invoices)


def rolling_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Realization scored against the series' own previous four quarters."""
    return ops.rolling_zscore(Tables(spark, tables_dir).rebate_invoices)


def seasonal_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend, quarter-of-year effect and residual of every rebate series."""
    return ops.seasonal_residuals(Tables(spark, tables_dir).rebate_invoices)


def control_chart_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EWMA and lower-CUSUM alarms over every realization series."""
    return ops.control_chart_alarms(Tables(spark, tables_dir).rebate_invoices)


def change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarter each realization series shifts level."""
    return ops.change_points(Tables(spark, tables_dir).rebate_invoices)


def peer_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Realization standardised within brand and quarter."""
    t = Tables(spark, tables_dir)
    return ops.peer_zscore(t.rebate_invoices, t.drugs)


def robust_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median-based z of realization within brand and quarter."""
    t = Tables(spark, tables_dir)
    return ops.robust_zscore(t.rebate_invoices, t.drugs)


def peer_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Realization against therapeutic-class peers' median and 5th percentile."""
    t = Tables(spark, tables_dir)
    return ops.peer_benchmark(t.rebate_invoices, t.drugs)


def fence_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Realization outliers by z-score, IQR fences and extreme percentiles."""
    return ops.fence_outliers(Tables(spark, tables_dir).rebate_invoices)


def dispute_spike_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispute rates far above the product's own normal prior quarters."""
    return ops.dispute_spike_pattern(Tables(spark, tables_dir).rebate_invoices)
