"""Back-testing jobs: plant labelled defects, then measure what the detectors find."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatescope.operators import inject as ops
from rebatescope.operators.claims import channel_share
from rebatescope.operators.leakage import leakage_rule_hits
from rebatescope.operators.patterns import (channel_omission_pattern, guarantee_shortfall_pattern,
                                            unit_error_pattern)
from rebatescope.operators.pricing import price_invoices
from rebatescope.operators.quality import validate_rebate_dataset
from rebatescope.operators.reports import top_volume_pairs as volume_pool
from rebatescope.operators.stats import running_totals
from rebatescope.sources.domain import write_domain_tables
from rebatescope.sources.tables import Tables
from rebatescope.sources.workspace import run_dir, stage


def inject_missing_rebate(spark: SparkSession, tables_dir: str, count: int = 5, seed: int = 42) -> DataFrame:
    """Labels planted by zeroing payment on sampled product-client-quarter keys."""
    t = Tables(spark, tables_dir)
    return ops.inject_missing_rebate(t.rebate_invoices, t.anomaly_labels, t.rebate_contracts, t.drugs,
                                     count=count, seed=seed).planted


def inject_unmapped_ndc(spark: SparkSession, tables_dir: str, count: int = 3, seed: int = 42) -> DataFrame:
    """Invoice lines planted for new, unmapped product codes."""
    t = Tables(spark, tables_dir)
    return ops.inject_unmapped_ndc(t.rebate_invoices, t.anomaly_labels, t.rebate_contracts, t.drugs,
                                   count=count, seed=seed).planted


def inject_yield_collapse(spark: SparkSession, tables_dir: str, quarter: str = "2024-Q3",
                          reduction_factor: float = 0.7, count: int = 3, seed: int = 42) -> DataFrame:
    """Labels planted by collapsing rebate yield on high-volume pairs in one quarter."""
    t = Tables(spark, tables_dir)
    pool = volume_pool(t.rebate_invoices, at_least=count)
    return ops.inject_yield_collapse(t.rebate_invoices, t.anomaly_labels, t.rebate_contracts, pool, quarter=quarter,
                                     reduction_factor=reduction_factor, count=count, seed=seed).planted


def inject_channel_omission(spark: SparkSession, tables_dir: str, count: int = 4, seed: int = 42) -> DataFrame:
    """Replacement retail and unpaid specialty lines planted for sampled invoice lines."""
    t = Tables(spark, tables_dir)
    return ops.inject_channel_omission(t.rebate_invoices, t.anomaly_labels, t.rebate_contracts,
                                       shares=channel_share(t.rx_claims), count=count, seed=seed).planted


def inject_unit_error(spark: SparkSession, tables_dir: str, unit_divisor: float = 10.0, count: int = 2,
                      seed: int = 42) -> DataFrame:
    """Lines changed by a planted unit-conversion error."""
    t = Tables(spark, tables_dir)
    return ops.inject_unit_error(t.rebate_invoices, t.anomaly_labels, t.rebate_contracts, t.drugs,
                                 unit_divisor=unit_divisor, count=count, seed=seed).planted


def inject_dispute_spike(spark: SparkSession, tables_dir: str, dispute_fraction: float = 0.5, count: int = 3,
                         seed: int = 42) -> DataFrame:
    """Labels planted by disputing part of the rebate on sampled manufacturer-brand-quarter groups."""
    t = Tables(spark, tables_dir)
    return ops.inject_dispute_spike(t.rebate_invoices, t.anomaly_labels, t.rebate_contracts, t.drugs,
                                    dispute_fraction=dispute_fraction, count=count, seed=seed).planted


def inject_missing_true_up(spark: SparkSession, tables_dir: str, year: int = 2024, count: int = 2,
                           seed: int = 42) -> DataFrame:
    """Labels planted for guarantee contracts missing their true-up."""
    t = Tables(spark, tables_dir)
    return ops.inject_missing_true_up(t.rebate_invoices, t.anomaly_labels, t.rebate_contracts, year=year,
                                      count=count, seed=seed).planted


# Default scenario list: (defect type, count), applied in order with seed + position.
DEFAULT_SCENARIOS = [("MISSING_REBATE", 5), ("UNMAPPED_NDC", 3), ("REBATE_YIELD_COLLAPSE", 3),
                     ("SPECIALTY_CHANNEL_OMISSION", 4), ("UNIT_CONVERSION_ERROR", 2), ("DISPUTE_SPIKE", 3),
                     ("GUARANTEE_TRUE_UP_MISSING", 2)]


def inject_scenarios(invoices, labels, contracts, drugs, claims, scenarios=DEFAULT_SCENARIOS, seed: int = 42):
    """Applies scenarios in order, the i-th with seed + i; an unknown type is an error."""
    for i, (kind, count) in enumerate(scenarios):
        s = seed + i
        if kind == "MISSING_REBATE":
            r = ops.inject_missing_rebate(invoices, labels, contracts, drugs, count=count, seed=s)
        elif kind == "UNMAPPED_NDC":
            r = ops.inject_unmapped_ndc(invoices, labels, contracts, drugs, count=count, seed=s)
        elif kind == "REBATE_YIELD_COLLAPSE":
            r = ops.inject_yield_collapse(invoices, labels, contracts, volume_pool(invoices, at_least=count),
                                          count=count, seed=s)
        elif kind == "SPECIALTY_CHANNEL_OMISSION":
            r = ops.inject_channel_omission(invoices, labels, contracts,
                                            shares=channel_share(claims) if claims is not None else None,
                                            count=count, seed=s)
        elif kind == "UNIT_CONVERSION_ERROR":
            r = ops.inject_unit_error(invoices, labels, contracts, drugs, count=count, seed=s)
        elif kind == "DISPUTE_SPIKE":
            r = ops.inject_dispute_spike(invoices, labels, contracts, drugs, count=count, seed=s)
        elif kind == "GUARANTEE_TRUE_UP_MISSING":
            r = ops.inject_missing_true_up(invoices, labels, contracts, count=count, seed=s)
        else:
            raise ValueError(f"unknown defect type {kind!r}")
        invoices, labels, contracts = stage(r.invoices, "planted_invoices"), stage(r.labels, "planted_labels"), r.contracts
    return invoices, labels, contracts


def invoices_from_claims(claims, drugs, contracts, seed: int = 42) -> DataFrame:
    """Priced invoice lines with the invoice columns the rest of the library reads."""
    priced = price_invoices(claims, drugs, contracts, seed=seed)
    ranked = running_totals(priced, ["invoice_quarter", "manufacturer", "ndc11", "client_id"], [])
    return ranked.select(F.col("_rank").cast("bigint").alias("invoice_id"), "invoice_quarter", "manufacturer", "ndc11",
                         "client_id", F.lit(None).cast("string").alias("channel"),
                         F.col("invoiced_utilization").cast("double"), F.lit(None).cast("bigint").alias("utilization_count"),
                         F.col("gross_cost").cast("double"), F.col("expected_rebate").cast("double"),
                         F.col("actual_rebate").cast("double"), F.col("disputed_rebate").cast("double"),
                         F.col("paid_rebate").cast("double"), F.lit(None).cast("date").alias("cutoff_date"))


def build_backtest_set(spark: SparkSession, tables_dir: str, scenarios=DEFAULT_SCENARIOS, seed: int = 42,
                       out_dir: str | None = None, validate: bool = True) -> DataFrame:
    """Prices the given claims, plants the scenarios, validates and writes invoices, labels and contracts.

    Returns the manifest: one row per table written with its row count and the
    labelled impact, plus one row per dataset check (a failed check never stops
    the write).
    """
    t = Tables(spark, tables_dir)
    invoices = stage(invoices_from_claims(t.rx_claims, t.drugs, t.rebate_contracts, seed=seed), "priced_invoices")
    labels = t.anomaly_labels.limit(0)
    invoices, labels, contracts = inject_scenarios(invoices, labels, t.rebate_contracts, t.drugs, t.rx_claims,
                                                   scenarios, seed)
    out = out_dir or run_dir(spark, "backtest_set")
    manifest = write_domain_tables(spark, {"rebate_invoices": invoices, "anomaly_labels": labels,
                                           "rebate_contracts": contracts}, out)
    manifest = manifest.select("table_name", F.lit("written").alias("kind"), F.col("row_count").alias("value"),
                               "labelled_impact", F.lit(None).cast("boolean").alias("passed"))
    if validate:
        written = Tables(spark, out)
        checks = validate_rebate_dataset(t.rx_claims, t.drugs, written.rebate_invoices, written.anomaly_labels)
        checks.write.mode("overwrite").parquet(f"{out}/checks")
        manifest = manifest.unionByName(spark.read.parquet(f"{out}/checks").select(
            F.col("check").alias("table_name"), F.lit("check").alias("kind"), F.col("n_failed").alias("value"),
            F.lit(None).cast("double").alias("labelled_impact"), "passed"))
    return manifest


def detector_backtest(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Plants each defect type in the given invoices, runs its detector and counts what was found.

    One row per defect type: planted, found and the share found.
    """
    t = Tables(spark, tables_dir)
    inv, lab, con, drugs, claims = t.rebate_invoices, t.anomaly_labels, t.rebate_contracts, t.drugs, t.rx_claims
    rows = []

    def rule_found(planted_keys: DataFrame, new_inv: DataFrame, rule: str, keys: list[str]) -> DataFrame:
        hits = leakage_rule_hits(new_inv, drugs).where(F.col("anomaly_type") == rule).select(*keys).distinct()
        return planted_keys.select(*keys).distinct().join(hits, keys, "left_semi")

    r = ops.inject_missing_rebate(inv, lab, con, drugs, seed=seed)
    k = r.planted.select("ndc11", "client_id", F.col("quarter").alias("invoice_quarter"))
    rows.append(("MISSING_REBATE", k, rule_found(k, r.invoices, "MISSING_REBATE", ["ndc11", "client_id", "invoice_quarter"])))
    r = ops.inject_unmapped_ndc(inv, lab, con, drugs, seed=seed)
    k = r.planted.select("ndc11", "client_id", "invoice_quarter")
    rows.append(("UNMAPPED_NDC", k, rule_found(k, r.invoices, "UNMAPPED_NDC", ["ndc11", "client_id", "invoice_quarter"])))
    r = ops.inject_yield_collapse(inv, lab, con, volume_pool(inv, at_least=3), seed=seed)
    k = r.planted.select("ndc11", "client_id", F.col("quarter").alias("invoice_quarter"))
    rows.append(("REBATE_YIELD_COLLAPSE", k, rule_found(k, r.invoices, "REBATE_YIELD_COLLAPSE",
                                                        ["ndc11", "client_id", "invoice_quarter"])))
    r = ops.inject_channel_omission(inv, lab, con, shares=channel_share(claims), seed=seed)
    k = (r.planted.where(F.col("channel") == "specialty").select("invoice_id")
         .join(inv.select("invoice_id", "ndc11", "client_id", F.col("invoice_quarter").alias("quarter")), "invoice_id")
         .select("ndc11", "client_id", "quarter"))
    found = k.distinct().join(channel_omission_pattern(r.invoices).select("ndc11", "client_id", "quarter"),
                              ["ndc11", "client_id", "quarter"], "left_semi")
    rows.append(("SPECIALTY_CHANNEL_OMISSION", k, found))
    r = ops.inject_unit_error(inv, lab, con, drugs, seed=seed)
    k = r.planted.select("invoice_id")
    found = k.join(unit_error_pattern(r.invoices, claims, drugs).select("invoice_id"), "invoice_id", "left_semi")
    rows.append(("UNIT_CONVERSION_ERROR", k, found))
    r = ops.inject_dispute_spike(inv, lab, con, drugs, seed=seed)
    k = r.planted.select("manufacturer", "brand_family", F.col("quarter").alias("invoice_quarter"))
    brands = drugs.groupBy("ndc11").agg(F.max_by("brand_family", "effective_date_start").alias("brand_family"))
    disputed = (leakage_rule_hits(r.invoices, drugs).where(F.col("anomaly_type") == "DISPUTE_SPIKE")
                .join(brands, "ndc11", "left").select(F.struct("manufacturer", "brand_family", "invoice_quarter").alias("_g")))
    found = k.select(F.struct("manufacturer", "brand_family", "invoice_quarter").alias("_g")).join(disputed, "_g", "left_semi")
    rows.append(("DISPUTE_SPIKE", k, found))
    r = ops.inject_missing_true_up(inv, lab, con, seed=seed)
    k = r.planted.select("contract_id")
    # a missing true-up means the contract's true-up payments never arrived
    pays = t.rebate_payments.join(k, "contract_id", "left_anti")
    short = guarantee_shortfall_pattern(r.contracts, r.invoices, pays, drugs).where(F.col("quarter") == "2024-Q4")
    found = k.join(short.select("contract_id"), "contract_id", "left_semi")
    rows.append(("GUARANTEE_TRUE_UP_MISSING", k, found))
    out = None
    for kind, planted, found in rows:
        part = planted.agg(F.count(F.lit(1)).alias("planted")).crossJoin(found.agg(F.count(F.lit(1)).alias("found")))
        part = part.select(F.lit(kind).alias("anomaly_type"), "planted", "found",
                           F.try_divide(F.col("found").cast("double"), F.col("planted").cast("double")).alias("recall"))
        out = part if out is None else out.unionByName(part)
    return out
