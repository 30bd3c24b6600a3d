"""Data-quality jobs: dataset checks, constraints, key integrity and reconciliations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatescope.operators import quality as ops
from rebatescope.operators.diagnostics import claim_quality_flags as flags
from rebatescope.operators.diagnostics import quality_scorecard as card
from rebatescope.operators.diagnostics import queue_diagnostics as diag
from rebatescope.sources.sinks import write_partitioned
from rebatescope.sources.tables import SCHEMAS, Tables
from rebatescope.sources.workspace import run_dir, stage
from rebatescope.functions.quarters import quarter_of

logger = logging.getLogger(__name__)


def validate_rebate_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass or fail of every dataset check over claims, drugs, invoices and labels."""
    t = Tables(spark, tables_dir)
    return ops.validate_rebate_dataset(t.rx_claims, t.drugs, t.rebate_invoices, t.anomaly_labels)


def record_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each declared column constraint, per table."""
    t = Tables(spark, tables_dir)
    return ops.record_violations({n: getattr(t, n) for n in
                                  ["drugs", "formulary", "rebate_contracts", "rebate_invoices", "anomaly_labels"]})


def orphan_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child key values missing from their parent tables."""
    return ops.orphan_key_report(Tables(spark, tables_dir))


def net_count_check(spark: SparkSession, tables_dir: str, feed_dir: str | None = None) -> DataFrame:
    """Net claim counts against invoiced claim counts per product, client and quarter.

    The overall verdict is logged and stored beside the rows, as table ``verdict``. With ``feed_dir``, the folder
    of a ``load_claim_feed`` run over the same tables, its claims are counted and need not be freed of repeats again.
    """
    t = Tables(spark, tables_dir)
    out = run_dir(spark, "net_count_check")
    claims = loaded_claims(spark, feed_dir) if feed_dir else t.rx_claims
    rows = write_partitioned(ops.net_count_check(claims, t.rebate_invoices, unique=bool(feed_dir)), f"{out}/rows")
    verdict = write_partitioned(ops.net_count_verdict(rows), f"{out}/verdict").first()
    logger.info("net claim counts %s: differences add up to %s, %s keys failed; stored in %s", "pass" if verdict["passed"] else "FAIL",
                verdict["total_diff"], verdict["failed_keys"], out)
    return rows


def gross_cost_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoiced gross cost against paid claims' gross cost."""
    t = Tables(spark, tables_dir)
    return ops.gross_cost_check(t.rx_claims, t.rebate_invoices)


def effective_date_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims outside their product's life or without a contract in force."""
    t = Tables(spark, tables_dir)
    return ops.effective_date_check(t.rx_claims, t.drugs, t.rebate_contracts)


def baseline_realization_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether unlabelled invoice lines realize close to their expected rebate."""
    t = Tables(spark, tables_dir)
    return ops.baseline_realization_check(t.rebate_invoices, t.anomaly_labels)


def contract_sanity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts with missing dates, implausible rates or overlapping terms."""
    return ops.contract_sanity_check(Tables(spark, tables_dir).rebate_contracts)


def payment_tieout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash payments tied to invoice lines, disputes to the unpaid amount."""
    t = Tables(spark, tables_dir)
    return ops.payment_tieout(t.rebate_invoices, t.rebate_payments)


def normalize_ndc_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw claim product codes in 11-digit form with validity, NDC9 and labeler."""
    return ops.normalize_ndc_codes(Tables(spark, tables_dir).rx_claims)


def orphan_reversal_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reversals whose original claim is missing or unknown."""
    return ops.orphan_reversals(Tables(spark, tables_dir).rx_claims)


def product_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes new in a quarter, or gone since the previous one."""
    return ops.product_churn(Tables(spark, tables_dir).rx_claims)


def load_claim_feed(spark: SparkSession, tables_dir: str, as_of: str = "2025-12-31",
                    out_dir: str | None = None) -> DataFrame:
    """Loads the claim feed under its declared schema, quarantines invalid claims and stores clean history.

    Valid claims go to ``<out>/history`` partitioned by fill quarter; invalid
    ones, with the names of every rule they break, to ``<out>/quarantine``.
    Returns the stored history.
    """
    t = Tables(spark, tables_dir)
    valid, bad = ops.validate_claim_feed(t.rx_claims, as_of=as_of)
    out = out_dir or run_dir(spark, "claim_feed")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    history = write_partitioned(valid.withColumn("fill_quarter", quarter_of("fill_date")), f"{out}/history",
                                partition_by="fill_quarter", sort_within=["fill_date", "claim_id"])
    return history.drop("fill_quarter")


def loaded_claims(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The first row of every claim, valid or quarantined, as a ``load_claim_feed`` run stored them in ``feed_dir``."""
    claims = spark.read.schema(SCHEMAS["rx_claims"])
    return claims.parquet(f"{feed_dir}/history").drop("fill_quarter").unionByName(claims.parquet(f"{feed_dir}/quarantine"))


def claim_feed_report(spark: SparkSession, tables_dir: str, feed_dir: str) -> DataFrame:
    """Rows read, repeated, kept and quarantined by a ``load_claim_feed`` run over the same tables, stored in ``feed_dir``."""
    t = Tables(spark, tables_dir)
    stored = spark.read.schema(SCHEMAS["rx_claims"])
    read = t.rx_claims.agg(F.count(F.lit(1)).alias("rows_read"))
    # each id is stored once, so its distinct ids need no search
    kept = stored.parquet(f"{feed_dir}/history").agg(F.count(F.lit(1)).alias("rows_kept"), F.count("claim_id").alias("_kept_ids"))
    quar = stored.parquet(f"{feed_dir}/quarantine").agg(F.count(F.lit(1)).alias("rows_quarantined"), F.count("claim_id").alias("_bad_ids"))
    return read.crossJoin(kept).crossJoin(quar).select(
        "rows_read", (F.col("rows_read") - F.col("_kept_ids") - F.col("_bad_ids")).alias("rows_repeated"), "rows_kept", "rows_quarantined")


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the claim feed and reports its counts and the reconciliation verdicts, stored beside the feed's history."""
    out = run_dir(spark, "claim_feed")
    load_claim_feed(spark, tables_dir, out_dir=out)
    report = ops.run_report(claim_feed_report(spark, tables_dir, out), validate_rebate_dataset(spark, tables_dir),
                            net_count_check(spark, tables_dir, out))
    return write_partitioned(report, f"{out}/report")


def claim_quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seventeen data-quality flags per claim."""
    t = Tables(spark, tables_dir)
    return flags(t.rx_claims, t.drugs, t.formulary, t.rebate_contracts, t.enrollment)


def quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly data-quality scorecard with stop-modelling gates and alerts."""
    t = Tables(spark, tables_dir)
    f = stage(flags(t.rx_claims, t.drugs, t.formulary, t.rebate_contracts, t.enrollment), "claim_flags")
    return card(f, t.rebate_invoices, t.rebate_payments, t.rebate_contracts, t.rx_claims)


def queue_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ground-truth-free checks of the audit queue."""
    t = Tables(spark, tables_dir)
    return diag(t.case_outcomes, t.rebate_invoices)


def dataset_check_offenders(spark: SparkSession, tables_dir: str, check: str) -> DataFrame:
    """The rows behind one dataset check of ``validate_rebate_dataset``, for analysts who ask for them."""
    t = Tables(spark, tables_dir)
    return ops.check_offenders(t.rx_claims, t.drugs, t.rebate_invoices, check)
