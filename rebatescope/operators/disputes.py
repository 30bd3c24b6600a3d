"""Dispute files: the claims behind each open dispute, as a manufacturer may see them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatescope.functions.money import cents
from rebatescope.functions.rebate import claim_rebate
from rebatescope.operators.claims import first_arrival, net_claims, with_claim_keys
from rebatescope.operators.common import keep_first
from rebatescope.operators.members import tokenize_members
from rebatescope.operators.pricing import resolve_eligibility
from rebatescope.operators.reports import current_outcomes
from rebatescope.sources.workspace import store

CASE = ["ndc11", "client_id", "invoice_quarter"]


def open_disputes(outcomes: DataFrame) -> DataFrame:
    """The cases whose latest review found them valid and whose dispute is pending."""
    return current_outcomes(outcomes).where("decision = 'VALID' and dispute_status = 'PENDING'").select(*CASE)


def supporting_claims(disputes: DataFrame, claims: DataFrame, drugs: DataFrame, formulary: DataFrame, contracts: DataFrame,
                      secret: str) -> DataFrame:
    """Every rebate-eligible claim behind the disputes, in its latest state, with contract terms and the member's token.

    Claims are netted first, so reversed ones never appear; only those of disputed cases go on to pricing.
    """
    netted = with_claim_keys(net_claims(claims)).withColumnRenamed("quarter", "invoice_quarter").join(disputes, CASE, "left_semi")
    versions = store(netted.select(F.col("version_claim_id").alias("claim_id")), "disputed_versions")
    rows, _ = tokenize_members(first_arrival(claims.join(versions, "claim_id", "left_semi")), secret)
    rows = store(rows, "disputed_claims")
    eligible = resolve_eligibility(rows, drugs, formulary, contracts, paid_only=False).where("eligible").select("claim_id", "contract_id", "applied_rate")
    terms = keep_first(contracts.select("contract_id", "contract_seq", "manufacturer", "rebate_basis"), ["contract_id"], ["contract_seq", "manufacturer"])
    priced = with_claim_keys(rows).withColumnRenamed("quarter", "invoice_quarter").join(eligible, "claim_id").join(terms, "contract_id")
    expected = claim_rebate("rebate_basis", "applied_rate", "days_supply", "gross_drug_cost", "quantity")
    return priced.select("manufacturer", *CASE, "claim_id", "member_token", "fill_date", "days_supply", "quantity", "gross_drug_cost",
                         "contract_id", "rebate_basis", "applied_rate", cents(expected).alias("expected_rebate"))


def dispute_totals_by_case(disputes: DataFrame, supporting: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per open dispute: how many claims support it, what they should have earned, and what was invoiced and paid."""
    owed = supporting.groupBy(*CASE).agg(F.count(F.lit(1)).alias("claims"), F.sum("expected_rebate").alias("expected_rebate"))
    billed = invoices.groupBy(*CASE).agg(cents(F.sum("expected_rebate")).alias("invoiced_rebate"),
                                         cents(F.sum("actual_rebate")).alias("received_rebate"))
    return (disputes.join(owed, CASE, "left").join(billed, CASE, "left")
                    .withColumn("claims", F.coalesce("claims", F.lit(0).cast("bigint"))))
