"""Pricing claims against contract terms.

Two pricers exist on purpose. ``price_invoices`` bills quarterly invoice
lines the way a manufacturer invoice builder does: all claims, the first
contract of a manufacturer, brand and client, dates ignored.
``price_paid_claims`` prices each paid claim by the drug, formulary and
contract records in force on its fill date, as an auditor would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatescope.functions.hashing import key_uniform
from rebatescope.functions.keys import brand_key, channel_key, client_key
from rebatescope.functions.money import cents, units4
from rebatescope.functions.quarters import quarter_of
from rebatescope.functions.rebate import claim_rebate, invoice_rebate
from rebatescope.operators.claims import first_arrival
from rebatescope.operators.common import keep_first
from rebatescope.operators.reference import latest_drugs
from rebatescope.operators.timelines import agreement_timeline, attach, drug_timeline, formulary_timeline


def quarterly_utilization(claims: DataFrame, drugs: DataFrame) -> DataFrame:
    """Quantity, days supply and gross cost per quarter, manufacturer, NDC, brand and client.

    All claim statuses count; only NDCs of the drug master (as stored).
    """
    d = latest_drugs(drugs).select("ndc11", "brand_family", "manufacturer")
    c = first_arrival(claims).join(d, "ndc11")
    return (c.groupBy(quarter_of("fill_date").alias("invoice_quarter"), "manufacturer", "ndc11",
                      "brand_family", client_key("group_id").alias("client_id"))
            .agg(F.sum("quantity").alias("_units"), F.sum("days_supply").cast("bigint").alias("total_days_supply"),
                 F.sum("gross_drug_cost").alias("_gross")))


def first_contract(contracts: DataFrame) -> DataFrame:
    """The first contract per manufacturer, brand and client: lowest sequence, then id."""
    return keep_first(contracts.select("manufacturer", "brand_family", "client_id", "contract_id", "contract_seq",
                                       "rebate_basis", "rebate_rate", "minimum_guarantee"),
                      ["manufacturer", "brand_family", "client_id"], ["contract_seq", "contract_id"])


def price_invoices(claims: DataFrame, drugs: DataFrame, contracts: DataFrame, seed: int = 42,
                   noise: tuple[float, float] = (0.95, 1.05)) -> DataFrame:
    """Bills quarterly invoice lines from claims with the first matching contract.

    actual = unrounded expected times a factor in ``noise`` drawn from a hash of
    the seed and the line key, so the same seed always gives the same amounts.
    Uncontracted lines stay with zero rebates.
    """
    util = quarterly_utilization(claims, drugs)
    terms = first_contract(contracts.where(F.col("client_id") != ""))
    j = util.join(terms, ["manufacturer", "brand_family", "client_id"], "left")
    expected = invoice_rebate("rebate_basis", "rebate_rate", "minimum_guarantee", "total_days_supply", "_gross", "_units")
    lo, hi = noise
    factor = F.lit(lo) + F.lit(hi - lo) * key_uniform(seed, "invoice_noise", "invoice_quarter", "manufacturer",
                                                      "ndc11", "client_id")
    actual = F.greatest(F.lit(0.0), expected * factor)
    return j.select(
        "invoice_quarter", "manufacturer", "ndc11", "brand_family", "client_id",
        units4("_units").alias("invoiced_utilization"), "total_days_supply",
        cents("_gross").alias("gross_cost"), "rebate_basis",
        cents(expected).alias("expected_rebate"), cents(actual).alias("actual_rebate"),
        cents(F.lit(0.0)).alias("disputed_rebate"), cents(actual).alias("paid_rebate"))


def paid_claims_with_drug(claims: DataFrame, drugs: DataFrame, inner: bool = True,
                          paid_only: bool = True, unique: bool = False) -> DataFrame:
    """Claims (first arrival; paid only by default) with client, quarter and the drug version in force.

    ``unique`` tells that ``claims`` holds first arrivals only.
    """
    c = claims if unique else first_arrival(claims)
    if paid_only:
        c = c.where(F.col("claim_status") == "paid")
    c = c.withColumns({"client_id": client_key("group_id"), "quarter": quarter_of("fill_date")})
    c = attach(c, drug_timeline(drugs), {"ndc11": "ndc11"}, "fill_date", "_d", how="inner" if inner else "left")
    return c.select("*", *[F.col(f"_d.{x}").alias(x) for x in ["brand_family", "manufacturer", "gpi_class", "specialty_flag", "package_size",
                                                               "launch_date"]]).drop("_d")


def attach_contract(c: DataFrame, contracts: DataFrame, all_client_fallback: bool = False, on: str = "fill_date") -> DataFrame:
    """Adds the winning contract in force on the day ``on`` as ``_k`` and the number of candidates as ``contract_matches``.

    With the fallback, contracts for all clients count where the client has none of its own.
    """
    brand = brand_key("brand_family")
    stretches = agreement_timeline(contracts)
    if not all_client_fallback:
        c = attach(c, stretches, {"brand": brand, "client_id": "client_id"}, on, "_k", "_own")
        return c.withColumn("contract_matches", F.coalesce("_own", F.lit(0))).drop("_own")
    c = attach(c, stretches.where(F.col("client_id") != ""), {"brand": brand, "client_id": "client_id"}, on, "_ko", "_own")
    c = attach(c, stretches.where(F.col("client_id") == ""), {"brand": brand}, on, "_ka", "_any")
    return c.withColumns({"_k": F.coalesce("_ko", "_ka"), "contract_matches": F.coalesce("_own", "_any", F.lit(0))}).drop("_ko", "_ka", "_own", "_any")


def _attach_formulary_and_contract(c: DataFrame, formulary: DataFrame, contracts: DataFrame,
                                   all_client_fallback: bool = False) -> DataFrame:
    """Adds tier, preferred flag and start of the formulary row in force, and the contract in force."""
    c = attach(c, formulary_timeline(formulary), {"client_id": "client_id", "ndc11": "ndc11"}, "fill_date", "_f")
    c = c.select("*", F.col("_f.tier").alias("tier"), F.col("_f.preferred_flag").alias("preferred_flag"),
                 F.col("_f.effective_date_start").alias("formulary_start")).drop("_f")
    return attach_contract(c, contracts, all_client_fallback)


def price_paid_claims(claims: DataFrame, drugs: DataFrame, formulary: DataFrame, contracts: DataFrame,
                      extra_columns: tuple[str, ...] = (), unique: bool = False) -> DataFrame:
    """Prices each paid claim by the drug, formulary and contract records in force on its fill date.

    One output row per paid claim whose NDC has a drug version in force. ``unique`` tells that ``claims``
    holds first arrivals only.
    """
    base = ["claim_id", "client_id", "ndc11", "fill_date", "quarter", "manufacturer", "brand_family",
            "days_supply", "quantity", "gross_drug_cost"]
    c = paid_claims_with_drug(claims, drugs, unique=unique).select(*base, *[x for x in extra_columns if x not in base])
    priced = _attach_formulary_and_contract(c, formulary, contracts)
    expected = claim_rebate("_k.rebate_basis", "_k.rebate_rate", "days_supply", "gross_drug_cost", "quantity")
    return priced.select(
        "claim_id", "client_id", "ndc11", "fill_date", "quarter", "manufacturer", "brand_family", "tier",
        "preferred_flag", F.col("_k.contract_id").alias("contract_id"), "contract_matches",
        F.col("_k.rebate_basis").alias("rebate_basis"), F.col("_k.rebate_rate").alias("rebate_rate"),
        cents(expected).alias("expected_rebate"), *extra_columns)


def price_claim_values(claims: DataFrame, drugs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Adds ``expected_rebate`` by the drug version and contract in force on the fill date, whatever the claim's status."""
    version = drug_timeline(drugs)
    c = attach(claims, version, {"ndc11": "ndc11"}, "fill_date", "_d").withColumn("brand_family", F.col("_d.brand_family"))
    c = attach_contract(c, contracts)
    expected = claim_rebate("_k.rebate_basis", "_k.rebate_rate", "days_supply", "gross_drug_cost", "quantity")
    return c.select(*claims.columns, cents(expected).alias("expected_rebate"))


def priced_claims_detail(claims: DataFrame, drugs: DataFrame, formulary: DataFrame, contracts: DataFrame,
                         paid_only: bool = True) -> DataFrame:
    """Claims priced as in ``price_paid_claims`` with the matched drug, formulary and contract details.

    With ``paid_only=False`` every status is priced the same way (for volume analytics).
    """
    c = paid_claims_with_drug(claims, drugs, paid_only=paid_only).select(
        "claim_id", "client_id", "ndc11", "fill_date", "quarter", "manufacturer", "brand_family", "member_id",
        "claim_status", F.lower(F.trim("channel")).alias("channel"), "days_supply", "quantity", "gross_drug_cost",
        "gpi_class", "specialty_flag", "package_size", "launch_date")
    priced = _attach_formulary_and_contract(c, formulary, contracts)
    expected = claim_rebate("_k.rebate_basis", "_k.rebate_rate", "days_supply", "gross_drug_cost", "quantity")
    return priced.select("*", F.col("_k.contract_id").alias("contract_id"),
                         F.col("_k.effective_date_start").alias("contract_start"),
                         F.col("_k.effective_date_end").alias("contract_end"),
                         cents(expected).alias("expected_rebate")).drop("_k")


def resolve_eligibility(claims: DataFrame, drugs: DataFrame, formulary: DataFrame, contracts: DataFrame,
                        paid_only: bool = True) -> DataFrame:
    """Decides whether a contract makes each paid claim (or each claim) rebate-eligible, and at which rate.

    The client's own in-force contracts win; all-client contracts apply only
    when the client has none. Channel (case-insensitive) and line-of-business
    exclusions, then the preferred-product requirement, can deny eligibility.
    """
    c = paid_claims_with_drug(claims, drugs, inner=False, paid_only=paid_only).select(
        "claim_id", "client_id", "ndc11", "fill_date", "brand_family",
        channel_key("channel").alias("channel"), "line_of_business")
    r = _attach_formulary_and_contract(c, formulary, contracts, all_client_fallback=True)
    k = F.col("_k")
    preferred = F.coalesce(F.col("preferred_flag"), F.lit(False))
    chan_ex = F.coalesce(F.exists(k.channel_exclusions, lambda x: F.lower(F.trim(x)) == F.col("channel")), F.lit(False))
    lob_ex = F.coalesce(F.array_contains(k.lob_exclusions, F.col("line_of_business")), F.lit(False))
    needs_pref = F.coalesce(k.requires_preferred, F.lit(False))
    reason = (F.when(k.isNull() | F.col("brand_family").isNull(), "NO_CONTRACT")
               .when(F.col("channel").isNotNull() & chan_ex, "CHANNEL_EXCLUDED")
               .when(F.col("line_of_business").isNotNull() & lob_ex, "LOB_EXCLUDED")
               .when(needs_pref & ~preferred & k.nonpreferred_rate.isNull(), "NOT_PREFERRED"))
    rate = F.when(needs_pref & ~preferred, k.nonpreferred_rate).otherwise(k.rebate_rate)
    return (r.withColumn("reason", reason)
            .select("claim_id", k.contract_id.alias("contract_id"), F.col("contract_matches").alias("match_count"),
                    (F.col("contract_matches") > 1).alias("ambiguous"), F.col("reason").isNull().alias("eligible"),
                    "reason", F.when(F.col("reason").isNull(), rate).alias("applied_rate")))
