"""Contracts that are invoiced away from their agreed rate for several quarters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rebatescope.functions.quarters import is_quarter_label, quarter_end, quarter_index
from rebatescope.operators.lookups import claim_volumes, contracts_in_force_on
from rebatescope.operators.reference import latest_drugs


def contract_rate_drift(invoices: DataFrame, claims: DataFrame, drugs: DataFrame, contracts: DataFrame,
                        tolerance: float = 0.05) -> DataFrame:
    """Runs of two or more consecutive quarters in which a contract's paid rate stays off its agreed rate.

    The paid rate is rebate received over volume, in the unit of the contract's
    basis. Scripts are known per product, client and quarter, so they count once
    however many lines share them. A quarter without volume ends a run.
    """
    key = ["ndc11", "client_id", "quarter"]
    lines = (invoices.where(is_quarter_label("invoice_quarter") & F.col("actual_rebate").isNotNull())
                     .withColumn("quarter", F.col("invoice_quarter")).withColumn("day", quarter_end("invoice_quarter"))
                     .join(latest_drugs(drugs).select("ndc11", "brand_family"), "ndc11", "left"))
    terms = contracts_in_force_on(lines, contracts, "day", ["invoice_id"]).where("k_rebate_basis != 'PMPM_GUARANTEE' and k_rebate_rate != 0")
    basis = F.col("k_rebate_basis")
    volume = (F.when(basis == "PER_30_DAY_SCRIPT", F.col("scripts_30")).when(basis == "PERCENT_GROSS_COST", F.col("gross_cost"))
               .when(basis == "PER_UNIT", F.col("invoiced_utilization")))
    billed = lines.join(terms, "invoice_id").join(claim_volumes(claims), key, "left").withColumn("volume", volume).where("volume > 0")
    once = F.when(F.first(basis) == "PER_30_DAY_SCRIPT", F.max("volume")).otherwise(F.sum("volume"))
    per_key = billed.groupBy("k_contract_id", "k_rebate_rate", *key).agg(F.sum("actual_rebate").alias("actual"), once.alias("volume"))
    rates = (per_key.groupBy(F.col("k_contract_id").alias("contract_id"), F.col("k_rebate_rate").alias("rate"), "quarter")
                    .agg(F.sum("actual").alias("actual"), F.sum("volume").alias("volume"))
                    .withColumn("implied", F.col("actual") / F.col("volume")).withColumn("drift", F.col("implied") / F.col("rate") - 1))
    off = rates.withColumn("direction", F.when(F.col("drift") > tolerance, "OVER").when(F.col("drift") < -tolerance, "UNDER")).where("direction is not null")
    # Within a run the quarter number and the row number grow together.
    in_time = Window.partitionBy("contract_id", "direction").orderBy("quarter")
    runs = off.withColumn("run", quarter_index("quarter") - F.row_number().over(in_time))
    return (runs.groupBy("contract_id", "direction", "run").agg(
                F.min("quarter").alias("first_quarter"), F.max("quarter").alias("last_quarter"), F.count(F.lit(1)).cast("int").alias("quarters"),
                F.first("rate").alias("contracted_rate"), F.avg("implied").alias("mean_implied_rate"),
                F.sum(F.col("actual") - F.col("rate") * F.col("volume")).alias("dollars"))
            .where("quarters >= 2")
            .select("contract_id", "first_quarter", "last_quarter", "quarters", "direction", "contracted_rate", "mean_implied_rate", "dollars"))
