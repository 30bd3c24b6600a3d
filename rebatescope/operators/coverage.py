"""Claims against the coverage of their members, and rebates that medical claims never got."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatescope.functions.keys import client_key
from rebatescope.functions.money import cents, safe_div, units4
from rebatescope.functions.quarters import is_quarter_label, quarter_of
from rebatescope.operators.claims import first_arrival
from rebatescope.operators.common import keep_first
from rebatescope.operators.medical import convert_medical_units
from rebatescope.operators.pricing import price_claim_values
from rebatescope.operators.timelines import attach, drug_timeline, timeline

K = ["ndc11", "client_id", "quarter"]


def claim_coverage(claims: DataFrame, enrollment: DataFrame, drugs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Whether each claim's member was covered on the fill date, by the claim's client and line of business.

    Of several spans in force, the one shown fits the claim's client, then its line of business, best; then the
    latest counts. ``expected_rebate`` is what is at stake on a paid claim.
    """
    c = first_arrival(claims).withColumn("client_id", client_key("group_id"))
    spans = timeline(enrollment, ["member_id"], ["start_date"], ["client_id", "line_of_business", "start_date"], "start_date", "end_date", every=True)
    known = enrollment.select(F.col("member_id").alias("_member")).distinct()
    c = attach(c, spans, {"member_id": "member_id"}, "fill_date", "_spans").join(known, F.col("member_id") == F.col("_member"), "left")
    fits = F.expr("""array_min(transform(_spans, s -> struct(
        s.client_id <> client_id as other_client, not coalesce(s.line_of_business = line_of_business, false) as other_lob,
        -unix_date(s.start_date) as age, s.client_id as client, s.line_of_business as lob)))""")
    c = c.withColumn("_span", fits)
    status = (F.when(F.col("member_id").isNull(), "NO_MEMBER").when(F.col("_member").isNull(), "UNKNOWN_MEMBER")
               .when(F.col("_span").isNull(), "NOT_COVERED").when(F.col("_span.other_client"), "WRONG_CLIENT")
               .when(F.col("line_of_business").isNotNull() & F.col("_span.other_lob"), "WRONG_LOB").otherwise("COVERED"))
    c = c.select("claim_id", "claim_status", "client_id", "ndc11", "fill_date", "days_supply", "gross_drug_cost", "quantity", status.alias("status"),
                 F.col("_span.client").alias("enrolled_client_id"), F.col("_span.lob").alias("enrolled_lob"))
    rebate = F.when(F.col("claim_status") == "paid", F.col("expected_rebate"))
    return price_claim_values(c, drugs, contracts).select("claim_id", "client_id", "status", "enrolled_client_id", "enrolled_lob", rebate.alias("expected_rebate"))


def medical_rebate_gap(medical: DataFrame, crosswalk: DataFrame, claims: DataFrame, drugs: DataFrame, contracts: DataFrame,
                       invoices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(gap, unresolved): rebates on medical claims per product, client and quarter with the part that no invoice billed,
    and the claims that resolve to no product code, with the reason.

    Units count as billed for pharmacy claims first; only what invoices hold beyond those can belong to medical claims.
    """
    m = keep_first(medical, ["med_claim_id"], ["service_date", "hcpcs"]).drop("hcpcs", "ndc11")
    m = m.join(convert_medical_units(medical, crosswalk), "med_claim_id")
    unresolved = m.where("ndc11_resolved is null").select("med_claim_id", "hcpcs", F.col("status").alias("reason"))
    resolved = m.where("ndc11_resolved is not null").select(
        F.col("ndc11_resolved").alias("ndc11"), "client_id", F.col("service_date").alias("fill_date"), quarter_of("service_date").alias("quarter"),
        F.col("ndc_units").alias("quantity"), F.col("billed_amount").alias("gross_drug_cost"), F.lit(None).cast("int").alias("days_supply"))
    versions = drug_timeline(drugs)
    resolved = attach(resolved, versions, {"ndc11": "ndc11"}, "fill_date", "_version", how="inner").drop("_version")
    per_key = price_claim_values(resolved, drugs, contracts).groupBy(*K).agg(
        F.count(F.lit(1)).alias("med_claims"), F.count("expected_rebate").alias("priced_claims"), units4(F.sum("quantity")).cast("double").alias("medical_units"),
        F.coalesce(F.sum("expected_rebate"), F.lit(0)).cast("decimal(18,2)").alias("medical_rebate"))
    paid = first_arrival(claims).where("claim_status = 'paid'").select("ndc11", client_key("group_id").alias("client_id"), "fill_date", "quantity",
                                                                       quarter_of("fill_date").alias("quarter"))
    paid = attach(paid, versions, {"ndc11": "ndc11"}, "fill_date", "_version", how="inner")
    pharmacy = paid.groupBy(*K).agg(units4(F.sum("quantity")).cast("double").alias("pharmacy_units"))
    billed = (invoices.where(is_quarter_label("invoice_quarter")).groupBy("ndc11", "client_id", F.col("invoice_quarter").alias("quarter"))
                      .agg(units4(F.sum("invoiced_utilization")).cast("double").alias("invoiced_units")))
    rows = per_key.join(pharmacy, K, "left").join(billed, K, "left").na.fill(0.0, ["medical_units", "pharmacy_units", "invoiced_units"])
    open_units = F.greatest(F.least(F.expr("pharmacy_units + medical_units - invoiced_units"), F.col("medical_units")), F.lit(0.0))
    rows = rows.withColumn("unbilled_units", open_units)
    share = F.coalesce(safe_div(F.col("medical_rebate").cast("double") * F.col("unbilled_units"), F.col("medical_units")), F.lit(0.0))
    return rows.select(*K, "med_claims", "priced_claims", "medical_units", "medical_rebate", "pharmacy_units", "invoiced_units", "unbilled_units",
                       share.alias("unbilled_rebate")), unresolved


def rebate_change_drivers(invoices: DataFrame) -> DataFrame:
    """Why each client's rebates changed on the previous quarter; the six parts add up to the change.

    For a product billed in both quarters the change splits into more or fewer units (``volume``), a different agreed
    rebate a unit (``rate``) and a different share of it paid (``realization``).
    """
    lines = (invoices.where(is_quarter_label("invoice_quarter")).groupBy("ndc11", "client_id", F.col("invoice_quarter").alias("quarter"))
             .agg(F.sum("invoiced_utilization").alias("u"), F.sum("expected_rebate").alias("e"), F.sum(F.coalesce("actual_rebate", F.lit(0.0))).alias("a")))
    following = F.expr("if(substring(quarter, 7, 1) = '4', concat(int(left(quarter, 4)) + 1, '-Q1'), concat(left(quarter, 6), int(substring(quarter, 7, 1)) + 1))")
    before = lines.select("ndc11", "client_id", following.alias("quarter"), F.col("u").alias("u0"), F.col("e").alias("e0"), F.col("a").alias("a0"))
    ends = lines.agg(F.min("quarter").alias("_first"), F.max("quarter").alias("_last"))  # one row
    rows = lines.join(before, K, "full").crossJoin(F.broadcast(ends)).where("quarter > _first and quarter <= _last")
    both = "a is not null and a0 is not null"
    split = f"{both} and u > 0 and e > 0 and u0 > 0 and e0 > 0"
    parts = {
        "rebate": "a", "previous_rebate": "a0", "volume": f"if({split}, (u - u0) * a0 / u0, 0)",
        "rate": f"if({split}, (e / u - e0 / u0) * u * a0 / e0, 0)", "realization": f"if({split}, a - e * a0 / e0, 0)",
        "started": "if(a0 is null, a, 0)", "stopped": "if(a is null, -a0, 0)", "other": f"if({both} and not ({split}), a - a0, 0)"}
    return rows.groupBy("client_id", "quarter").agg(
        *(cents(F.coalesce(F.sum(F.expr(value)), F.lit(0.0))).cast("double").alias(name) for name, value in parts.items()))
