"""Jobs that grow or derive load-test tables from the volumes of the given tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebatescope.operators import derive as ops
from rebatescope.sources.tables import Tables


def expand_claims(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Claim-level load-test data with the same per-NDC claim counts as the claim feed."""
    return ops.expand_claims(ops.claim_volumes_by_ndc(Tables(spark, tables_dir).rx_claims), seed=seed)


def derive_drugs(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A drug master for the claimed product codes."""
    return ops.derive_drugs(Tables(spark, tables_dir).rx_claims, seed=seed)


def derive_formulary(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A formulary covering seventy percent of claimed client-product pairs."""
    t = Tables(spark, tables_dir)
    return ops.derive_formulary(t.rx_claims, t.drugs, seed=seed)


def derive_contracts(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Rebate contracts for the drug master's brands and the claimed clients."""
    t = Tables(spark, tables_dir)
    return ops.derive_contracts(t.drugs, t.rx_claims, seed=seed)
