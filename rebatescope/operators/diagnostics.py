"""Claim-level quality flags, the monthly quality scorecard and ground-truth-free queue diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatescope.functions.keys import brand_key, client_key, is_ndc11
from rebatescope.functions.money import safe_div
from rebatescope.functions.quarters import is_quarter_label, quarter_index, quarter_of
from rebatescope.operators.claims import first_arrival, with_original
from rebatescope.operators.reference import latest_drugs
from rebatescope.operators.stats import group_quantiles, top_n_per_group
from rebatescope.operators.timelines import agreement_timeline, attach, drug_timeline, formulary_timeline, timeline

CLAIM_FLAGS = ["invalid_ndc_format", "unknown_ndc", "inactive_ndc", "missing_brand", "missing_formulary",
               "missing_contract", "ambiguous_contract", "ambiguous_manufacturer", "quantity_nonpositive",
               "quantity_outlier", "days_supply_invalid", "plan_paid_over_gross", "reversal_without_original",
               "orphan_reversal", "late_payment", "future_fill", "member_not_enrolled"]


def _t(c):
    return F.coalesce(c, F.lit(False))


def claim_quality_flags(claims, drugs, formulary, contracts, enrollment, as_of: str = "2025-12-31",
                        late_days: int = 90, outlier_factor: float = 10.0) -> DataFrame:
    """Seventeen data-quality flags per claim (first arrival) and their count.

    Dated tables are joined as timelines and the others by their key, so every
    join adds at most one row to a claim and none regroups them.
    """
    c = first_arrival(claims).withColumns({"client_id": client_key("group_id"),
                                           "channel_n": F.lower(F.trim("channel"))})
    d = latest_drugs(drugs).select("ndc11", F.col("brand_family").alias("_brand"), F.lit(True).alias("_known"))
    per_brand = drugs.groupBy(brand_key("brand_family").alias("_bk")).agg(
        (F.count_distinct("manufacturer") > 1).alias("_multi_mfr"))
    med = group_quantiles(c.where(F.col("quantity") > 0), ["ndc11"], "quantity", {"_med_q": 0.5}).drop("n")
    covered = timeline(enrollment, ["member_id", "client_id"], ["start_date"], ["start_date"], "start_date", "end_date")
    agreements = agreement_timeline(contracts)
    brand = brand_key("_brand")
    j = (with_original(c, claims, "_orig").join(d, "ndc11", "left").join(med, "ndc11", "left").join(per_brand, brand == F.col("_bk"), "left"))
    j = attach(j, drug_timeline(drugs), {"ndc11": "ndc11"}, "fill_date", "_version", "_active")
    j = attach(j, formulary_timeline(formulary), {"client_id": "client_id", "ndc11": "ndc11"}, "fill_date", "_status", "_on_formulary")
    j = attach(j, agreements.where(F.col("client_id") != ""), {"brand": brand, "client_id": "client_id"}, "fill_date", "_agreement", "_own")
    j = attach(j, agreements.where(F.col("client_id") == ""), {"brand": brand}, "fill_date", "_for_all", "_any")
    j = attach(j, covered, {"member_id": "member_id", "client_id": "client_id"}, "fill_date", "_span", "_enrolled")
    known = _t(F.col("_known"))
    rev = F.col("claim_status").isin("reversed", "adjusted")
    flags = {
        "invalid_ndc_format": ~is_ndc11("ndc11"),
        "unknown_ndc": ~known,
        "inactive_ndc": known & F.col("_active").isNull(),
        "missing_brand": known & F.col("_brand").isNull(),
        "missing_formulary": F.col("_on_formulary").isNull(),
        "missing_contract": F.col("_own").isNull() & F.col("_any").isNull(),
        "ambiguous_contract": _t(F.col("_own") > 1),
        "ambiguous_manufacturer": _t(F.col("_multi_mfr")),
        "quantity_nonpositive": _t(F.col("quantity") <= 0),
        "quantity_outlier": _t((F.col("quantity") > outlier_factor * F.col("_med_q"))
                               | ((F.col("quantity") > 0) & (F.col("quantity") < F.col("_med_q") / outlier_factor))),
        "days_supply_invalid": _t((F.col("days_supply") <= 0) | (F.col("days_supply") > 365)),
        "plan_paid_over_gross": _t(F.col("plan_paid") > F.col("gross_drug_cost") + 0.01),
        "reversal_without_original": rev & F.col("original_claim_id").isNull(),
        "orphan_reversal": rev & F.col("original_claim_id").isNotNull() & F.col("_orig").isNull(),
        "late_payment": _t(F.datediff("paid_date", "fill_date") > late_days),
        "future_fill": _t((F.col("fill_date") > F.lit(as_of).cast("date")) | (F.col("fill_date") > F.col("paid_date"))),
        "member_not_enrolled": F.col("_enrolled").isNull(),
    }
    out = j.select("claim_id", "fill_date", "ndc11", *[v.alias(n) for n, v in flags.items()])
    return out.withColumn("flag_count", sum(F.col(f).cast("int") for f in CLAIM_FLAGS).cast("int"))


# Scorecard thresholds: metric -> (yellow, red, higher_is_worse).
SCORECARD = {
    "missing_ndc_rate": (0.03, 0.05, True), "missing_contract_rate": (0.05, 0.10, True),
    "missing_formulary_rate": (0.02, 0.05, True), "reversal_mismatch_rate": (0.01, 0.02, True),
    "unit_exceptions": (20, 50, True), "new_unmapped_ndcs": (50, 100, True),
    "invoice_match_rate": (0.95, 0.90, False), "payment_match_rate": (0.95, 0.90, False),
}
# Stop-modelling gates over the whole period: metric -> limit (the gate trips above it).
GATES = {"orphan_ndc_share": 0.05, "unbacked_invoice_share": 0.10, "invalid_ndc_share": 0.01,
         "count_mismatch_share": 0.01, "missing_contract_date_share": 0.05, "reversal_imbalance_share": 0.02}


def quality_scorecard(flags: DataFrame, invoices: DataFrame, payments: DataFrame, contracts: DataFrame,
                      claims: DataFrame) -> DataFrame:
    """Monthly metrics graded GREEN / YELLOW / RED, plus stop-modelling gates and alerts over the whole period.

    Rows: (period, metric, value, grade). Gates and alerts use period 'ALL' and
    grade STOP / ALERT / OK.
    """
    month = F.date_format("fill_date", "yyyy-MM")
    first_seen = flags.where(F.col("unknown_ndc") & F.col("ndc11").isNotNull()).groupBy("ndc11").agg(
        F.min(month).alias("_first_month"))
    m = flags.withColumn("period", month).join(first_seen, "ndc11", "left")
    monthly = m.groupBy("period").agg(
        F.avg(F.col("unknown_ndc").cast("double")).alias("missing_ndc_rate"),
        F.avg(F.col("missing_contract").cast("double")).alias("missing_contract_rate"),
        F.avg(F.col("missing_formulary").cast("double")).alias("missing_formulary_rate"),
        F.avg((F.col("orphan_reversal") | F.col("reversal_without_original")).cast("double")).alias("reversal_mismatch_rate"),
        F.count_if("quantity_outlier").cast("double").alias("unit_exceptions"),
        F.count_distinct(F.when(F.col("_first_month") == F.col("period"), F.col("ndc11"))).cast("double").alias("new_unmapped_ndcs"))
    lines = invoices.where(is_quarter_label("invoice_quarter"))
    ck = first_arrival(claims).select("ndc11", client_key("group_id").alias("client_id"),
                                      quarter_of("fill_date").alias("invoice_quarter")).distinct().withColumn("_backed", F.lit(True))
    paid_ids = payments.where(F.col("invoice_id").isNotNull()).select("invoice_id").distinct().withColumn("_paid", F.lit(True))
    li = lines.join(ck, ["ndc11", "client_id", "invoice_quarter"], "left").join(paid_ids, "invoice_id", "left")
    inv_month = li.groupBy(F.concat(F.substring("invoice_quarter", 1, 4), F.lit("-"),
                                    F.lpad((F.substring("invoice_quarter", 7, 1).cast("int") * 3).cast("string"), 2, "0")).alias("period")).agg(
        F.avg(_t(F.col("_backed")).cast("double")).alias("invoice_match_rate"),
        F.avg(_t(F.col("_paid")).cast("double")).alias("payment_match_rate"))
    metrics = monthly.join(inv_month, "period", "full_outer")
    long = metrics.select("period", F.inline(F.array(*[
        F.struct(F.lit(k).alias("metric"), F.col(k).alias("value")) for k in SCORECARD]))).where(F.col("value").isNotNull())
    grade = F.lit("GREEN")
    for name, (yellow, red, worse_high) in SCORECARD.items():
        v = F.col("value")
        g = (F.when(v >= red, "RED").when(v >= yellow, "YELLOW") if worse_high
             else F.when(v < red, "RED").when(v < yellow, "YELLOW")).otherwise("GREEN")
        grade = F.when(F.col("metric") == name, g).otherwise(grade)
    graded = long.withColumn("grade", grade)
    total = flags.agg(
        F.avg(F.col("unknown_ndc").cast("double")).alias("orphan_ndc_share"),
        F.avg(F.col("invalid_ndc_format").cast("double")).alias("invalid_ndc_share"),
        F.avg((F.col("orphan_reversal") | F.col("reversal_without_original")).cast("double")).alias("reversal_imbalance_share"))
    inv_tot = li.agg((1 - F.avg(_t(F.col("_backed")).cast("double"))).alias("unbacked_invoice_share"))
    net = first_arrival(claims).agg((F.count_if(F.col("claim_status") == "paid")
                                     - F.count_if(F.col("claim_status") == "reversed")).alias("_net"))
    inv_cnt = invoices.agg(F.sum("utilization_count").alias("_inv"))
    mismatch = net.crossJoin(inv_cnt).select(
        F.abs(safe_div(F.col("_inv") - F.col("_net"), F.col("_net"))).alias("count_mismatch_share"))
    dates = contracts.agg(F.avg(F.col("effective_date_start").isNull().cast("double")).alias("missing_contract_date_share"))
    gates = total.crossJoin(inv_tot).crossJoin(mismatch).crossJoin(dates)
    gate_rows = gates.select(F.lit("ALL").alias("period"), F.inline(F.array(*[
        F.struct(F.lit(k).alias("metric"), F.col(k).alias("value"),
                 F.when(F.col(k) > v, F.lit("STOP")).otherwise(F.lit("OK")).alias("grade")) for k, v in GATES.items()])))
    alerts = graded.groupBy().agg(
        F.count_if((F.col("metric") == "missing_ndc_rate") & (F.col("grade") == "RED")).cast("double").alias("missing_ndc_alerts"),
        F.count_if((F.col("metric") == "invoice_match_rate") & (F.col("grade") == "RED")).cast("double").alias("reconciliation_alerts"))
    alert_rows = alerts.select(F.lit("ALL").alias("period"), F.inline(F.array(*[
        F.struct(F.lit(k).alias("metric"), F.col(k).alias("value"),
                 F.when(F.col(k) > 0, F.lit("ALERT")).otherwise(F.lit("OK")).alias("grade"))
        for k in ["missing_ndc_alerts", "reconciliation_alerts"]])))
    return graded.unionByName(gate_rows).unionByName(alert_rows)


def queue_diagnostics(outcomes: DataFrame, invoices: DataFrame, k: int = 50) -> DataFrame:
    """Checks of the audit queue that need no ground truth, as (metric, dimension, value) rows.

    reviewer_agreement: share of cases seen by two or more analysts whose
    decisions all agree. queue_stability: per quarter, the share of the
    quarter's top-k (by gap) product-client pairs that were also in the
    previous quarter's top-k. concentration: share of the queue's gap held by
    its largest manufacturer and client. rule_queue_overlap: of lines flagged
    by the missing or low-realization rule or in a quarter's top-k, the share
    flagged by both.
    """
    key = ["ndc11", "client_id", "invoice_quarter"]
    per_case = outcomes.groupBy(*key).agg(F.count_distinct("analyst_id").alias("_a"),
                                          F.count_distinct("decision").alias("_d"))
    agree = per_case.where(F.col("_a") >= 2).agg(
        F.avg((F.col("_d") == 1).cast("double")).alias("value"), F.count(F.lit(1)).alias("_n"))
    rows = [agree.select(F.lit("reviewer_agreement").alias("metric"), F.lit("all").alias("dimension"), "value")]
    lines = (invoices.where(is_quarter_label("invoice_quarter"))
             .withColumn("gap", F.col("expected_rebate") - F.coalesce(F.col("actual_rebate"), F.lit(0.0))))
    top = top_n_per_group(lines.where(F.col("gap") > 0), ["invoice_quarter"],
                          [F.col("gap").desc(), F.col("invoice_id")], k)
    pairs = top.select("ndc11", "client_id", quarter_index("invoice_quarter").alias("_q"), "invoice_quarter").distinct()
    prev = pairs.select("ndc11", "client_id", (F.col("_q") + 1).alias("_q"), F.lit(True).alias("_was"))
    stab = (pairs.join(prev, ["ndc11", "client_id", "_q"], "left").groupBy("invoice_quarter")
            .agg(F.avg(_t(F.col("_was")).cast("double")).alias("value")))
    rows.append(stab.select(F.lit("queue_stability").alias("metric"), F.col("invoice_quarter").alias("dimension"), "value"))
    for dim in ("manufacturer", "client_id"):
        by = top.groupBy(dim).agg(F.sum("gap").alias("_g"))
        conc = by.agg((F.max("_g") / F.sum("_g")).alias("value"))
        rows.append(conc.select(F.lit("concentration").alias("metric"), F.lit(dim).alias("dimension"), "value"))
    rule = _t(((F.col("expected_rebate") > 1000) & (F.coalesce(F.col("actual_rebate"), F.lit(0.0)) == 0))
              | (safe_div(F.coalesce(F.col("actual_rebate"), F.lit(0.0)), F.col("expected_rebate")) < 0.75))
    flagged = lines.withColumn("_rule", rule).join(top.select("invoice_id", F.lit(True).alias("_queue")), "invoice_id", "left")
    ov = flagged.agg(safe_div(F.count_if(F.col("_rule") & _t(F.col("_queue"))),
                              F.count_if(F.col("_rule") | _t(F.col("_queue")))).alias("value"))
    rows.append(ov.select(F.lit("rule_queue_overlap").alias("metric"), F.lit("all").alias("dimension"), "value"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


