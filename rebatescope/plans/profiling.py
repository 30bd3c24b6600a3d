"""Profiling jobs: what the claim, drug, formulary, contract and invoice tables look like."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebatescope.operators import claims as claim_ops
from rebatescope.operators import profile as ops
from rebatescope.sources.tables import Tables


def category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percentage of rows per value of the profiled categorical columns."""
    t = Tables(spark, tables_dir)
    return ops.category_mix({
        "rx_claims.channel": (t.rx_claims, "channel"),
        "rx_claims.days_supply": (t.rx_claims, "days_supply"),
        "drugs.specialty_flag": (t.drugs, "specialty_flag"),
        "formulary.tier": (t.formulary, "tier"),
        "rebate_contracts.rebate_basis": (t.rebate_contracts, "rebate_basis"),
    })


def group_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median, quartiles and maximum of claim gross cost by channel."""
    return ops.claim_group_stats(Tables(spark, tables_dir).rx_claims)


def monthly_claim_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of claims per fill month."""
    return ops.monthly_claim_volume(Tables(spark, tables_dir).rx_claims)


def realization_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of invoice realization clipped to [0, 1.1] in fifty bins."""
    return ops.realization_histogram(Tables(spark, tables_dir).rebate_invoices)


def dispute_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disputed rebate dollars by manufacturer, brand and quarter."""
    t = Tables(spark, tables_dir)
    return ops.dispute_totals(t.rebate_invoices, t.drugs)


def label_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled defects per anomaly type with a total row."""
    return ops.label_summary(Tables(spark, tables_dir).anomaly_labels)


def formulary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of claimed client-product pairs on the formulary."""
    t = Tables(spark, tables_dir)
    return ops.formulary_coverage(t.rx_claims, t.formulary)


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty product-manufacturer pairs with the most expected rebate."""
    return ops.top_products(Tables(spark, tables_dir).rebate_invoices)


def steepest_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight sharpest falls in line realization."""
    return ops.steepest_drops(Tables(spark, tables_dir).rebate_invoices)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts, distinct keys, ranges and totals of the domain tables."""
    return ops.table_profile(Tables(spark, tables_dir))


def runout_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each invoice quarter is final or still in claims runout."""
    return ops.runout_status(Tables(spark, tables_dir).rebate_invoices)


def channel_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's share of claimed quantity within product, client and quarter."""
    return claim_ops.channel_share(Tables(spark, tables_dir).rx_claims)


def net_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each original claim once, in its latest state, after reversals and adjustments."""
    return claim_ops.net_claims(Tables(spark, tables_dir).rx_claims)
