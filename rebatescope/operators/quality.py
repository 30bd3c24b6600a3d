"""Data-quality checks: row constraints, key integrity, reconciliations and feed validation.

Checks never raise: each returns a table of results (and, where useful, the
offending rows), so one failing check does not stop the others. Row-level
checks of one table are fused into a single aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebatescope.functions.keys import brand_key, client_key, is_ndc11
from rebatescope.functions.money import cents
from rebatescope.functions.quarters import is_quarter_label, quarter_of
from rebatescope.functions.rebate import BASES, PMPM_GUARANTEE
from rebatescope.operators.claims import first_arrival
from rebatescope.operators.common import in_force
from rebatescope.operators.labels import with_label_hits
from rebatescope.operators.reference import drug_profile
from rebatescope.sources.workspace import store

INVOICE_AMOUNTS = ["invoiced_utilization", "expected_rebate", "actual_rebate", "disputed_rebate", "paid_rebate"]


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _any(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


# Declared column constraints per table: (rule, test that is true for a violating row).
def record_rules() -> dict[str, list[tuple[str, Column]]]:
    def date_order():
        return _true(F.col("effective_date_end").isNotNull() & (F.col("effective_date_end") <= F.col("effective_date_start")))

    amounts = [F.col(c) for c in INVOICE_AMOUNTS]
    return {
        "drugs": [("ndc_format", ~is_ndc11("ndc11")), ("package_size", _true(F.col("package_size") <= 0)),
                  ("date_order", date_order())],
        "formulary": [("ndc_format", ~is_ndc11("ndc11")), ("date_order", date_order()),
                      ("tier", _true((F.col("tier") < 1) | (F.col("tier") > 6)))],
        "rebate_contracts": [
            ("date_order", date_order()), ("start_missing", F.col("effective_date_start").isNull()),
            ("basis", ~_true(F.col("rebate_basis").isin(*BASES))),
            ("negative", _true((F.col("rebate_rate") < 0) | (F.col("minimum_guarantee") < 0))),
            ("pmpm_guarantee", _true((F.col("rebate_basis") == PMPM_GUARANTEE) & F.col("minimum_guarantee").isNull()))],
        "rebate_invoices": [
            ("ndc_format", ~is_ndc11("ndc11")), ("quarter_format", ~is_quarter_label("invoice_quarter")),
            ("amount_null", _any([a.isNull() for a in amounts])),
            ("amount_negative", _true(_any([a < 0 for a in amounts]))),
            ("paid_over_actual", _true(F.col("paid_rebate") > F.col("actual_rebate") + 0.01)),
            ("disputed_over_actual", _true(F.col("disputed_rebate") > F.col("actual_rebate") + 0.01))],
        "anomaly_labels": [("quarter_format", ~is_quarter_label("quarter")),
                           ("impact_negative", _true(F.col("estimated_impact") < 0))],
    }


def validate_records(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Splits a table into valid rows and rejected rows carrying ``violations`` (rule names)."""
    rules = record_rules()[table]
    tagged = df.withColumn("violations", F.array_compact(F.array(*[F.when(t, F.lit(r)) for r, t in rules])))
    return (tagged.where(F.size("violations") == 0).drop("violations"),
            tagged.where(F.size("violations") > 0))


def record_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each declared rule, per table; zero counts included. One pass per table."""
    out = None
    for table, rules in record_rules().items():
        row = tables[table].agg(*[F.count_if(t).alias(r) for r, t in rules])
        part = row.select(F.inline(F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"),
                                                       F.col(r).cast("bigint").alias("violations"))
                                             for r, _ in rules])))
        out = part if out is None else out.unionByName(part)
    return out


def orphan_keys(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, examples: int = 20):
    """Distinct child values (nulls ignored) missing from the parent: (values, orphans, first examples)."""
    values = child.select(F.col(child_col).cast("string").alias("v")).where(F.col("v").isNotNull()).distinct()
    parents = parent.select(F.col(parent_col).cast("string").alias("v")).where(F.col("v").isNotNull()).distinct()
    marked = values.join(parents.withColumn("known", F.lit(True)), "v", "left")
    counts = marked.agg(F.count(F.lit(1)).alias("child_values"), F.count_if(F.col("known").isNull()).alias("orphans"))
    orphans = marked.where(F.col("known").isNull()).select("v")
    first = orphans.orderBy("v").limit(examples).agg(F.sort_array(F.collect_list("v")).alias("examples"))
    return counts.crossJoin(first)


def orphan_key_report(t) -> DataFrame:
    """Child key values missing from their parent tables, for every declared relation."""
    relations = [
        ("claim_ndc", t.rx_claims, "ndc11", t.drugs, "ndc11"),
        ("invoice_ndc", t.rebate_invoices, "ndc11", t.drugs, "ndc11"),
        ("formulary_ndc", t.formulary, "ndc11", t.drugs, "ndc11"),
        ("contract_manufacturer", t.rebate_contracts, "manufacturer", t.drugs, "manufacturer"),
        ("contract_brand", t.rebate_contracts, "brand_family", t.drugs, "brand_family"),
        ("payment_invoice", t.rebate_payments, "invoice_id", t.rebate_invoices, "invoice_id"),
        ("claim_member", t.rx_claims, "member_id", t.enrollment, "member_id"),
        ("medical_hcpcs", t.medical_claims, "hcpcs", t.hcpcs_crosswalk, "hcpcs"),
    ]
    out = None
    for name, child, ccol, parent, pcol in relations:
        part = orphan_keys(child, ccol, parent, pcol).select(
            F.lit(name).alias("relation"), "child_values", "orphans",
            F.coalesce(F.col("examples"), F.array().cast("array<string>")).alias("examples"))
        out = part if out is None else out.unionByName(part)
    return out


def _check_rows(name: str, agg_df: DataFrame) -> DataFrame:
    return agg_df.select(F.lit(name).alias("check"), (F.col("n_failed") == 0).alias("passed"),
                         F.col("n_checked").cast("bigint").alias("n_checked"),
                         F.col("n_failed").cast("bigint").alias("n_failed"))


def _unfolded(df: DataFrame, failed: dict[str, F.Column]) -> DataFrame:
    """One row per check from a single pass: ``failed`` maps each check to the aggregate that counts its failures."""
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[n.cast("bigint").alias(check) for check, n in failed.items()])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(check).alias("check"), (F.col(check) == 0).alias("passed"), F.col("_rows").alias("n_checked"),
                 F.col(check).alias("n_failed")) for check in failed])))


def claims_vs_invoice_quantity(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoice lines beside the summed quantity of all claim rows with the same NDC, group id and fill quarter."""
    q = claims.groupBy("ndc11", F.col("group_id").alias("client_id"),
                       quarter_of("fill_date").alias("invoice_quarter")).agg(F.sum("quantity").alias("claimed"))
    j = invoices.join(q, ["ndc11", "client_id", "invoice_quarter"])
    return j.withColumn("_bad", _true(F.abs(F.col("invoiced_utilization") - F.col("claimed"))
                                      > F.abs(F.col("claimed")) * 0.01 + 0.01))


def validate_rebate_dataset(claims: DataFrame, drugs: DataFrame, invoices: DataFrame, labels: DataFrame,
                            future_cutoff: str = "2025-12-31") -> DataFrame:
    """The dataset checks, one result row each; label checks only when labels exist."""
    cutoff = F.lit(future_cutoff).cast("date")
    ndc = claims.select("ndc11").where(F.col("ndc11").isNotNull()).distinct()
    known = drugs.select("ndc11").distinct().withColumn("known", F.lit(True))
    ndc_known = _check_rows("claim_ndc_in_drugs", ndc.join(known, "ndc11", "left").agg(
        F.count(F.lit(1)).alias("n_checked"), F.count_if(F.col("known").isNull()).alias("n_failed")))
    claim_checks = _unfolded(claims, {
        "claim_null_keys": F.count_if(F.col("claim_id").isNull() | F.col("ndc11").isNull() | F.col("group_id").isNull()),
        "future_claims": F.count_if(_true(F.col("fill_date") > cutoff)),
    })
    inv_tests = {
        "invoice_null_keys": F.col("invoice_quarter").isNull() | F.col("manufacturer").isNull()
        | F.col("ndc11").isNull() | F.col("client_id").isNull(),
        "expected_negative": _true(F.col("expected_rebate") < 0),
        "actual_negative": _true(F.col("actual_rebate") < 0),
        "paid_over_actual": _true(F.col("paid_rebate") > F.col("actual_rebate") + 0.01),
        "disputed_over_actual": _true(F.col("disputed_rebate") > F.col("actual_rebate") + 0.01),
        "utilization_not_positive": _true(F.col("invoiced_utilization") <= 0),
    }
    line_keys = F.count_distinct(F.struct("invoice_quarter", "manufacturer", "ndc11", "client_id", "channel"))
    invoice_checks = _unfolded(invoices, {n: F.count_if(t) for n, t in inv_tests.items()}
                               | {"invoice_duplicates": F.count(F.lit(1)) - line_keys})
    rec = claims_vs_invoice_quantity(claims, invoices).agg(F.count(F.lit(1)).alias("n_checked"),
                                                           F.count_if("_bad").alias("n_failed"))
    return (ndc_known.unionByName(claim_checks).unionByName(invoice_checks)
                     .unionByName(_check_rows("utilization_reconciles", rec)).unionByName(label_checks(invoices, labels)))


def label_checks(invoices: DataFrame, labels: DataFrame) -> DataFrame:
    """Planted-label checks; rows appear only when the label table is not empty."""
    k = ["ndc11", "client_id", "quarter"]
    totals = invoices.groupBy("ndc11", "client_id", F.col("invoice_quarter").alias("quarter")).agg(
        F.sum("expected_rebate").alias("_e"), F.sum("actual_rebate").alias("_a"), F.count(F.lit(1)).alias("_rows"))
    lab = labels.select(*k, "anomaly_type", "estimated_impact").join(totals, k, "left")
    missing_ok = _true((F.col("_e") > 0) & (F.col("_a") == 0))
    collapse_ok = F.col("_rows").isNotNull() & ((F.col("_e") <= 0) | _true(F.try_divide(F.col("_a"), F.col("_e")) <= 0.80))
    unit_ok = F.col("_rows").isNotNull() & _true(F.col("estimated_impact") > 0)
    per = lab.agg(
        F.count(F.lit(1)).alias("_labels"),
        F.count_if(F.col("anomaly_type") == "MISSING_REBATE").alias("m_n"),
        F.count_if((F.col("anomaly_type") == "MISSING_REBATE") & ~missing_ok).alias("m_f"),
        F.count_if(F.col("anomaly_type") == "REBATE_YIELD_COLLAPSE").alias("c_n"),
        F.count_if((F.col("anomaly_type") == "REBATE_YIELD_COLLAPSE") & ~collapse_ok).alias("c_f"),
        F.count_if(F.col("anomaly_type") == "UNIT_CONVERSION_ERROR").alias("u_n"),
        F.count_if((F.col("anomaly_type") == "UNIT_CONVERSION_ERROR") & ~unit_ok).alias("u_f"))
    rows = per.where(F.col("_labels") > 0).select(F.inline(F.array(
        F.struct(F.lit("missing_rebate_labels").alias("check"), F.col("m_n").alias("n_checked"), F.col("m_f").alias("n_failed")),
        F.struct(F.lit("collapse_labels").alias("check"), F.col("c_n").alias("n_checked"), F.col("c_f").alias("n_failed")),
        F.struct(F.lit("unit_error_labels").alias("check"), F.col("u_n").alias("n_checked"),
                 F.col("u_f").alias("n_failed")))))
    return _check_rows_named(rows)


def _check_rows_named(rows: DataFrame) -> DataFrame:
    return rows.select("check", (F.col("n_failed") == 0).alias("passed"), F.col("n_checked").cast("bigint").alias("n_checked"),
                       F.col("n_failed").cast("bigint").alias("n_failed"))


def check_offenders(claims: DataFrame, drugs: DataFrame, invoices: DataFrame, check: str,
                    future_cutoff: str = "2025-12-31") -> DataFrame:
    """The rows behind one failed dataset check, for analysts who ask for them."""
    cutoff = F.lit(future_cutoff).cast("date")
    tests = {
        "claim_ndc_in_drugs": lambda: claims.select("ndc11").where(F.col("ndc11").isNotNull()).distinct()
        .join(drugs.select("ndc11").distinct(), "ndc11", "left_anti"),
        "claim_null_keys": lambda: claims.where(F.col("claim_id").isNull() | F.col("ndc11").isNull()
                                                | F.col("group_id").isNull()),
        "future_claims": lambda: claims.where(_true(F.col("fill_date") > cutoff)),
        "expected_negative": lambda: invoices.where(_true(F.col("expected_rebate") < 0)),
        "actual_negative": lambda: invoices.where(_true(F.col("actual_rebate") < 0)),
        "paid_over_actual": lambda: invoices.where(_true(F.col("paid_rebate") > F.col("actual_rebate") + 0.01)),
        "disputed_over_actual": lambda: invoices.where(_true(F.col("disputed_rebate") > F.col("actual_rebate") + 0.01)),
        "utilization_not_positive": lambda: invoices.where(_true(F.col("invoiced_utilization") <= 0)),
        "utilization_reconciles": lambda: claims_vs_invoice_quantity(claims, invoices).where("_bad").drop("_bad"),
        "invoice_duplicates": lambda: invoices.groupBy("invoice_quarter", "manufacturer", "ndc11", "client_id", "channel")
        .count().where(F.col("count") > 1),
    }
    return tests[check]()


def net_count_check(claims: DataFrame, invoices: DataFrame, per_key_limit: int = 10, unique: bool = False) -> DataFrame:
    """Paid-minus-reversed claim counts against invoiced claim counts per (ndc11, client_id, quarter).

    ``unique`` tells that ``claims`` holds first arrivals only.
    """
    c = claims if unique else first_arrival(claims)
    net = c.groupBy("ndc11", client_key("group_id").alias("client_id"), quarter_of("fill_date").alias("quarter")).agg(
        (F.count_if(F.col("claim_status") == "paid") - F.count_if(F.col("claim_status") == "reversed")).alias("net_claims"))
    inv = invoices.groupBy("ndc11", "client_id", F.col("invoice_quarter").alias("quarter")).agg(
        F.sum("utilization_count").alias("invoiced_count"))
    j = net.join(inv, ["ndc11", "client_id", "quarter"], "full_outer")
    diff = F.coalesce(F.col("invoiced_count"), F.lit(0)) - F.coalesce(F.col("net_claims"), F.lit(0))
    return j.select("ndc11", "client_id", "quarter",
                    F.coalesce(F.col("net_claims"), F.lit(0)).cast("bigint").alias("net_claims"),
                    F.coalesce(F.col("invoiced_count"), F.lit(0)).cast("bigint").alias("invoiced_count"),
                    diff.cast("bigint").alias("diff"), (F.abs(diff) < per_key_limit).alias("passed"))


def net_count_verdict(per_key: DataFrame, overall_limit: int = 100) -> DataFrame:
    """Overall verdict of the net count check: |sum of differences| under the limit."""
    return per_key.agg(F.sum("diff").alias("total_diff"), F.count_if(~F.col("passed")).alias("failed_keys")).withColumn(
        "passed", F.abs(F.coalesce(F.col("total_diff"), F.lit(0))) < overall_limit)


def run_report(feed: DataFrame, checks: DataFrame, per_key: DataFrame, overall_limit: int = 100) -> DataFrame:
    """One row per metric of a run: feed counts, the net count difference, failed checks and the overall verdict.

    ``feed`` is one row of feed counts, ``checks`` has a row per dataset check
    and ``per_key`` the net count check's rows. Counts have no limit to pass.
    """
    failed = checks.agg(F.count_if(~F.coalesce("passed", F.lit(False))).alias("checks_failed"))
    totals = feed.crossJoin(failed).crossJoin(net_count_verdict(per_key, overall_limit).select("total_diff"))  # one row each
    totals = totals.withColumn("difference", F.abs(F.coalesce("total_diff", F.lit(0))))
    verdict = F.when(F.col("difference") >= overall_limit, 1).otherwise(0) + F.when(F.col("checks_failed") > 0, 1).otherwise(0)
    metrics = [("rows_read", F.col("rows_read"), None), ("rows_repeated", F.col("rows_repeated"), None),
               ("claims_kept", F.col("rows_kept"), None), ("claims_quarantined", F.col("rows_quarantined"), None),
               ("net_count_difference", F.col("difference"), overall_limit - 1), ("checks_failed", F.col("checks_failed"), 0),
               ("verdict", verdict, 0)]
    rows = F.array(*[F.struct(F.lit(name).alias("metric"), value.cast("bigint").alias("value"), F.lit(most).cast("bigint").alias("max_value"))
                     for name, value, most in metrics])
    return totals.select(F.inline(rows)).withColumn("passed", F.col("value") <= F.col("max_value"))


def gross_cost_check(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoiced gross cost against paid claims' gross cost per key present on both sides."""
    c = first_arrival(claims).where(F.col("claim_status") == "paid")
    g = c.groupBy("ndc11", client_key("group_id").alias("client_id"), quarter_of("fill_date").alias("quarter")).agg(
        F.sum("gross_drug_cost").alias("claims_gross"))
    inv = invoices.groupBy("ndc11", "client_id", F.col("invoice_quarter").alias("quarter")).agg(
        F.sum("gross_cost").alias("invoiced_gross"))
    j = g.join(inv, ["ndc11", "client_id", "quarter"])
    diff = F.col("invoiced_gross") - F.col("claims_gross")
    tol = F.greatest(F.lit(0.01) * F.col("claims_gross"), F.lit(100.0))
    return j.select("ndc11", "client_id", "quarter", "claims_gross", "invoiced_gross", diff.alias("diff"),
                    (F.abs(diff) < tol).alias("passed"))


def effective_date_check(claims: DataFrame, drugs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Paid claims filled before launch, after discontinuation, or with no contract in force."""
    prof = drug_profile(drugs).select("ndc11", F.col("brand_family").alias("_brand"), "first_launch", "last_end")
    c = (first_arrival(claims).where(F.col("claim_status") == "paid").join(prof, "ndc11")
         .select("claim_id", "ndc11", "fill_date", client_key("group_id").alias("client_id"),
                 brand_key("_brand").alias("_bk"), "first_launch", "last_end"))
    k = contracts.select(brand_key("brand_family").alias("_kb"), F.col("client_id").alias("_kc"),
                         F.col("effective_date_start").alias("_ks"), F.col("effective_date_end").alias("_ke"))
    own = (F.col("_bk") == F.col("_kb")) & (F.col("client_id") == F.col("_kc")) & in_force("_ks", "_ke", "fill_date")
    anyc = (F.col("_bk") == F.col("_kb")) & in_force("_ks", "_ke", "fill_date")
    no_contract = (c.join(k, own, "left_anti")
                   .join(k.where(F.col("_kc") == ""), anyc, "left_anti")
                   .select("claim_id", F.lit("NO_CONTRACT").alias("issue"), "ndc11", "fill_date"))
    before = c.where(F.col("fill_date") < F.col("first_launch")).select(
        "claim_id", F.lit("BEFORE_LAUNCH").alias("issue"), "ndc11", "fill_date")
    after = c.where(_true(F.col("fill_date") > F.col("last_end"))).select(
        "claim_id", F.lit("AFTER_END").alias("issue"), "ndc11", "fill_date")
    return before.unionByName(after).unionByName(no_contract)


def baseline_realization_check(invoices: DataFrame, labels: DataFrame) -> DataFrame:
    """Unlabelled lines should realize 0.90–1.10 of expected; few may have volume but no rebate."""
    lines = with_label_hits(invoices, labels).where(~F.col("is_hit"))
    r = F.try_divide(F.coalesce(F.col("actual_rebate"), F.lit(0.0)), F.col("expected_rebate"))
    pos = F.col("expected_rebate") > 0
    agg = lines.agg(F.count_if(pos).alias("lines"),
                    F.count_if(pos & (r >= 0.90) & (r <= 1.10)).alias("in_band"),
                    F.count_if(_true((F.col("invoiced_utilization") > 0) & (F.col("expected_rebate") == 0))).alias("zero_rebate_lines"))
    share = F.try_divide(F.col("in_band").cast("double"), F.nullif(F.col("lines").cast("double"), F.lit(0.0)))
    return agg.select(F.col("lines").cast("bigint"), F.col("in_band").cast("bigint"), share.alias("share"),
                      F.col("zero_rebate_lines").cast("bigint"),
                      _true((share > 0.95) & (F.col("zero_rebate_lines") < 20)).alias("passed"))


def contract_sanity_check(contracts: DataFrame, script_bounds=(1.0, 50.0), gross_bounds=(0.10, 0.40)) -> DataFrame:
    """Contracts with a missing start, an implausible rate, or terms overlapping another for the same key."""
    missing = contracts.where(F.col("effective_date_start").isNull()).select("contract_id", F.lit("MISSING_START").alias("issue"))
    rate, basis = F.col("rebate_rate"), F.col("rebate_basis")
    bad = contracts.where(_true(((basis == "PER_30_DAY_SCRIPT") & ((rate < script_bounds[0]) | (rate > script_bounds[1])))
                                | ((basis == "PERCENT_GROSS_COST") & ((rate < gross_bounds[0]) | (rate > gross_bounds[1])))))
    bad = bad.select("contract_id", F.lit("BAD_RATE").alias("issue"))
    key = ["manufacturer", "brand_family", "client_id"]
    a = contracts.select(*key, "contract_id", "effective_date_start", "effective_date_end").where(
        # a contract that ends before it starts is in force on no day and overlaps nothing
        F.col("effective_date_start") <= F.coalesce("effective_date_end", F.lit("9999-12-31").cast("date")))
    b = a.select(*[F.col(k).alias(f"_b_{k}") for k in key], F.col("contract_id").alias("_b_id"),
                 F.col("effective_date_start").alias("_b_s"), F.col("effective_date_end").alias("_b_e"))
    cond = ([a[k] == b[f"_b_{k}"] for k in key] + [a.contract_id != b._b_id,
            a.effective_date_start <= F.coalesce(b._b_e, F.lit("9999-12-31").cast("date")),
            b._b_s <= F.coalesce(a.effective_date_end, F.lit("9999-12-31").cast("date"))])
    overlap = a.join(b, cond, "left_semi").select("contract_id", F.lit("OVERLAP").alias("issue"))
    return missing.unionByName(bad).unionByName(overlap)


def payment_tieout(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Ties cash to invoice lines and disputes to the unpaid amount; classifies every line and stray payment."""
    p = (payments.distinct().where(F.col("invoice_id").isNotNull()).groupBy("invoice_id")
         .agg(F.sum("paid_amount").alias("_paid"), F.sum("writeoff_amount").alias("_wo"), F.lit(True).alias("_has_pay")))
    i = invoices.select("invoice_id", "paid_rebate", "actual_rebate", "disputed_rebate", F.lit(True).alias("_has_inv"))
    j = i.join(p, "invoice_id", "full_outer")
    total = F.coalesce(F.col("_paid"), F.lit(0.0))
    diff = total - F.col("paid_rebate")
    status = (F.when(F.col("_has_inv").isNull(), "ORPHAN_PAYMENT")
               .when((F.col("paid_rebate") > 0) & F.col("_has_pay").isNull(), "NO_PAYMENT")
               .when(F.abs(diff) <= 0.01, "TIED").when(diff < -0.01, "SHORT").otherwise("OVER"))
    ties = F.when(F.col("_has_inv").isNotNull(), F.abs(F.col("disputed_rebate") - (
        F.coalesce(F.col("actual_rebate"), F.lit(0.0)) - F.col("paid_rebate"))) <= 0.01)
    return j.select("invoice_id", cents("paid_rebate").alias("paid_rebate"), cents(total).alias("payments_total"),
                    cents(F.coalesce(F.col("_wo"), F.lit(0.0))).alias("writeoff_total"), cents(diff).alias("diff"),
                    status.alias("status"), ties.alias("dispute_ties"))


CLAIM_CHANNELS = ["retail", "mail", "specialty"]
CLAIM_STATUSES = ["paid", "reversed", "adjusted", "pending"]
LINES_OF_BUSINESS = ["Commercial", "Medicare", "Medicaid", "Exchange"]


def claim_feed_rules(as_of: str = "2025-12-31") -> list[tuple[str, Column]]:
    """Validity rules of the claim feed: (rule name, test that is true for a valid row)."""
    return [
        ("member_present", F.col("member_id").isNotNull()),
        ("ndc_format", is_ndc11("ndc11")),
        ("fill_not_future", _true(F.col("fill_date") <= F.lit(as_of).cast("date"))),
        ("days_supply_range", _true((F.col("days_supply") > 0) & (F.col("days_supply") <= 365))),
        ("quantity_positive", _true(F.col("quantity") > 0)),
        ("plan_paid_nonnegative", _true(F.col("plan_paid") >= 0)),
        ("gross_nonnegative", _true(F.col("gross_drug_cost") >= 0)),
        ("plan_paid_within_gross", _true(F.col("plan_paid") <= F.col("gross_drug_cost") + 0.01)),
        ("channel_known", _true(F.col("channel").isin(*CLAIM_CHANNELS))),
        ("status_known", _true(F.col("claim_status").isin(*CLAIM_STATUSES))),
        ("lob_known", F.col("line_of_business").isNull() | _true(F.col("line_of_business").isin(*LINES_OF_BUSINESS))),
    ]


def validate_claim_feed(claims: DataFrame, as_of: str = "2025-12-31") -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined): one row per claim id, quarantined rows listing every broken rule.

    The checked claims are stored, so that writing the two parts doesn't look for repeats once for each.
    """
    c = first_arrival(claims).select(*claims.columns)
    tagged = store(c.withColumn("broken_rules", F.array_compact(F.array(
        *[F.when(~ok, F.lit(name)) for name, ok in claim_feed_rules(as_of)]))), "checked_claims")
    return (tagged.where(F.size("broken_rules") == 0).drop("broken_rules"),
            tagged.where(F.size("broken_rules") > 0))


def normalize_ndc(raw: Column) -> Column:
    """11-digit NDC from a raw code, or null when invalid.

    Surrounding white space is removed. Exactly 11 ASCII digits are kept;
    three hyphen-separated digit groups of at most 5, 4 and 2 digits that
    total 10 or 11 digits are padded to 5-4-2. A bare 10-digit code is
    ambiguous and therefore invalid.
    """
    s = F.regexp_replace(raw, r"\A\s+|\s+\z", "")
    g = r"\A([0-9]{1,5})-([0-9]{1,4})-([0-9]{1,2})\z"
    hyphen_ok = _true(s.rlike(g)) & (F.length(F.regexp_replace(s, "-", "")).isin(10, 11))
    padded = F.concat(F.lpad(F.regexp_extract(s, g, 1), 5, "0"), F.lpad(F.regexp_extract(s, g, 2), 4, "0"),
                      F.lpad(F.regexp_extract(s, g, 3), 2, "0"))
    return F.when(is_ndc11(s), s).when(hyphen_ok, padded)


def normalize_ndc_codes(claims: DataFrame) -> DataFrame:
    """Distinct raw claim NDCs normalised to 11 digits, with validity, NDC9 and labeler."""
    raw = claims.select(F.col("ndc11").alias("raw_ndc")).where(F.col("raw_ndc").isNotNull()).distinct()
    n = normalize_ndc(F.col("raw_ndc"))
    return raw.select("raw_ndc", n.alias("ndc11")).select(
        "raw_ndc", "ndc11", F.col("ndc11").isNotNull().alias("is_valid"),
        F.substring("ndc11", 1, 9).alias("ndc9"), F.substring("ndc11", 1, 5).alias("labeler"))


def orphan_reversals(claims: DataFrame, unique: bool = False) -> DataFrame:
    """Reversal claims whose original claim id is null or names no claim in the feed.

    ``unique`` tells that ``claims`` holds first arrivals only.
    """
    c = (claims if unique else first_arrival(claims)).where(F.col("claim_status") == "reversed")
    # few claims are named as an original; only those need to be looked up and sorted
    named = claims.select(F.col("original_claim_id").alias("_id")).where("_id is not null").distinct()
    ids = claims.select(F.col("claim_id").alias("_id")).join(named.hint("shuffle_hash"), "_id", "left_semi").distinct()
    j = c.join(ids, F.col("original_claim_id") == F.col("_id"), "left")
    reason = F.when(F.col("original_claim_id").isNull(), "NULL_ORIGINAL").when(F.col("_id").isNull(), "UNKNOWN_ORIGINAL")
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(F.lit("ORPHAN_REVERSAL").alias("pattern"), "claim_id", "original_claim_id", "reason", "ndc11",
                    client_key("group_id").alias("client_id"), quarter_of("fill_date").alias("quarter")))


def product_churn(claims: DataFrame) -> DataFrame:
    """NDCs new in a quarter versus the previous calendar quarter, and NDCs gone since it."""
    q = claims.select(quarter_of("fill_date").alias("quarter"),
                      (F.year("fill_date") * 4 + F.quarter("fill_date") - 1).alias("qidx"), "ndc11")
    present = q.where(F.col("ndc11").isNotNull()).select("qidx", "quarter", "ndc11").distinct()
    quarters = q.select("qidx", "quarter").where(F.col("qidx").isNotNull()).distinct()
    prev_populated = quarters.select("qidx", "quarter").join(
        quarters.select((F.col("qidx") + 1).alias("qidx")), "qidx")
    shifted = present.select((F.col("qidx") + 1).alias("qidx"), "ndc11")
    new = (present.join(prev_populated.select("qidx"), "qidx", "left_semi")
           .join(shifted, ["qidx", "ndc11"], "left_anti")
           .select("quarter", "ndc11", F.lit("NEW").alias("change")))
    gone = (shifted.join(prev_populated, "qidx").join(present.select("qidx", "ndc11"), ["qidx", "ndc11"], "left_anti")
            .select("quarter", "ndc11", F.lit("GONE").alias("change")))
    return new.unionByName(gone)
