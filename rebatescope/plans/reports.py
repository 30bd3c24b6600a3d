"""Reporting jobs for finance and audit leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebatescope.operators import coverage, disputes, drift, history, recovery
from rebatescope.operators import reports as ops
from rebatescope.plans.io import token_secret
from rebatescope.plans.patterns import leakage_case_union
from rebatescope.sources.sinks import write_csv_extract
from rebatescope.sources.tables import Tables
from rebatescope.sources.workspace import run_dir, store


def audit_window_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrecovered dollars by time left before the audit window closes."""
    return ops.audit_window_risk(Tables(spark, tables_dir).rebate_invoices)


def leakage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leakage by quarter with year-to-date totals, and the top members by leakage."""
    return ops.leakage_summary(Tables(spark, tables_dir).rebate_invoices)


def time_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, validate or test assignment of invoice lines by quarter."""
    return ops.time_split(Tables(spark, tables_dir).rebate_invoices)


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal history selected for model training."""
    t = Tables(spark, tables_dir)
    return ops.training_rows(t.rebate_invoices, t.drugs)


def config_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analyst-maintained rule conditions evaluated over invoice lines."""
    return ops.config_rules(Tables(spark, tables_dir).rebate_invoices)


def recovery_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dollars identified, validated and recovered from analyst outcomes."""
    t = Tables(spark, tables_dir)
    return ops.recovery_metrics(t.case_outcomes, t.rebate_invoices)


def top_volume_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top fifth of product-client pairs by positive expected rebate."""
    return ops.top_volume_pairs(Tables(spark, tables_dir).rebate_invoices)


def recovery_net_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recovered dollars net of review and dispute cost, by manufacturer, client and quarter."""
    t = Tables(spark, tables_dir)
    return recovery.recovery_net_value(t.case_outcomes, t.rebate_invoices)


def recovery_by_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which leakage patterns pay off once analysts have reviewed their cases."""
    t = Tables(spark, tables_dir)
    return recovery.recovery_by_pattern(t.case_outcomes, t.rebate_invoices, t.drugs, leakage_case_union(spark, tables_dir))


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated, validated, recovered and pending dollars, leakage by cause, and its age."""
    t = Tables(spark, tables_dir)
    return recovery.executive_summary(t.case_outcomes, t.rebate_invoices, t.drugs, leakage_case_union(spark, tables_dir))


def audit_queue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each published audit queue added, kept and dropped."""
    return history.audit_queue_history(Tables(spark, tables_dir).published_queues)


def case_audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete history of every reviewed case, in order."""
    t = Tables(spark, tables_dir)
    return history.case_audit_trail(t.case_outcomes, t.rebate_invoices, t.rebate_payments, t.published_queues)


def contract_rate_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts paid away from their agreed rate for several quarters."""
    t = Tables(spark, tables_dir)
    return drift.contract_rate_drift(t.rebate_invoices, t.rx_claims, t.drugs, t.rebate_contracts)


def claim_coverage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims outside their member's coverage, or booked to the wrong client or line of business."""
    t = Tables(spark, tables_dir)
    return coverage.claim_coverage(t.rx_claims, t.enrollment, t.drugs, t.rebate_contracts)


def medical_rebate_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebates on physician-administered drugs and the part that no invoice billed; unresolved claims are stored apart."""
    t = Tables(spark, tables_dir)
    gap, unresolved = coverage.medical_rebate_gap(t.medical_claims, t.hcpcs_crosswalk, t.rx_claims, t.drugs, t.rebate_contracts, t.rebate_invoices)
    store(unresolved, "unresolved_medical_claims")
    return gap


def rebate_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, rate, short payment, or products gained and lost: why each client's rebates changed."""
    return coverage.rebate_change_drivers(Tables(spark, tables_dir).rebate_invoices)


def monthly_program_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of each month's newly queued cases, and whether the queue needs a second look."""
    t = Tables(spark, tables_dir)
    return history.monthly_program_monitor(t.published_queues, t.rebate_invoices, t.case_outcomes)


def dispute_packages(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """The claims behind every open dispute, without member ids.

    Also writes one CSV package per manufacturer, the totals of each dispute, and apart from them the disputes
    that no claim supports.
    """
    t = Tables(spark, tables_dir)
    open_cases = store(disputes.open_disputes(t.case_outcomes), "open_disputes")
    claims = store(disputes.supporting_claims(open_cases, t.rx_claims, t.drugs, t.formulary, t.rebate_contracts, token_secret(spark, secret)),
                   "dispute_claims")
    out = run_dir(spark, "dispute_packages")
    write_csv_extract(claims, f"{out}/claims", partition_by="manufacturer")
    totals = store(disputes.dispute_totals_by_case(open_cases, claims, t.rebate_invoices), "dispute_case_totals")
    write_csv_extract(totals.where("claims > 0"), f"{out}/cases")
    write_csv_extract(totals.where("claims = 0"), f"{out}/unsupported")
    return claims
