"""Pricing jobs: invoice lines from claims, paid-claim pricing and eligibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebatescope.operators import pricing as ops
from rebatescope.operators.restatement import restate_quarters
from rebatescope.operators.timelines import contract_history
from rebatescope.sources.sinks import write_partitioned
from rebatescope.sources.tables import Tables
from rebatescope.sources.workspace import run_dir


def price_invoices(spark: SparkSession, tables_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Bills quarterly manufacturer invoice lines from claims and stores them partitioned by quarter."""
    t = Tables(spark, tables_dir)
    invoices = ops.price_invoices(t.rx_claims, t.drugs, t.rebate_contracts, seed=seed)
    path = out_dir or run_dir(spark, "invoices")
    return write_partitioned(invoices, path, partition_by="invoice_quarter",
                             sort_within=["invoice_quarter", "manufacturer", "ndc11", "client_id"])


def price_paid_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each paid claim priced by the records in force on its fill date."""
    t = Tables(spark, tables_dir)
    return ops.price_paid_claims(t.rx_claims, t.drugs, t.formulary, t.rebate_contracts)


def resolve_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each paid claim is rebate-eligible under its contract, and why not."""
    t = Tables(spark, tables_dir)
    return ops.resolve_eligibility(t.rx_claims, t.drugs, t.formulary, t.rebate_contracts)


def contract_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which contract applies when, per brand and client, with gaps and rate changes."""
    return contract_history(Tables(spark, tables_dir).rebate_contracts)


def restate_closed_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each billed product, client and quarter was worth at the invoice cutoff and is worth now."""
    t = Tables(spark, tables_dir)
    return restate_quarters(t.rx_claims, t.drugs, t.rebate_contracts, t.rebate_invoices)
