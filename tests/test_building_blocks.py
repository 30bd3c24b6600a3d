"""Hand-built rows for the building blocks: formulas, thresholds, ties, nulls and odd keys."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from rebatescope.functions.quarters import quarter_end, quarter_index, quarter_start
from rebatescope.functions.rebate import claim_rebate, invoice_rebate
from rebatescope.operators.claims import first_arrival, net_claims
from rebatescope.operators.common import in_force
from rebatescope.operators.leakage import leakage_rule_hits
from rebatescope.operators.quality import normalize_ndc, validate_records
from rebatescope.operators.stats import group_quantiles, running_totals, top_n_per_group
from rebatescope.sources.tables import SCHEMAS

D = dt.date
TS = dt.datetime


def claims_df(spark, rows):
    names = SCHEMAS["rx_claims"].fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["rx_claims"])


def test_first_arrival_keeps_earliest_row(spark):
    rows = [
        {"claim_id": "C1", "arrival_ts": TS(2024, 1, 5), "quantity": 2.0, "claim_status": "paid"},
        {"claim_id": "C1", "arrival_ts": TS(2024, 1, 2), "quantity": 1.0, "claim_status": "paid"},
        {"claim_id": "C1", "arrival_ts": TS(2024, 1, 2), "quantity": 1.0, "claim_status": "paid"},
        {"claim_id": "C2", "arrival_ts": TS(2024, 3, 1), "quantity": 5.0, "claim_status": "paid"},
    ]
    out = {r.claim_id: r.quantity for r in first_arrival(claims_df(spark, rows)).collect()}
    assert out == {"C1": 1.0, "C2": 5.0}


def test_net_claims_follows_chains_and_drops_reversed(spark):
    base = {"fill_date": D(2024, 1, 1), "ndc11": "12345678901", "group_id": "G1", "days_supply": 30,
            "quantity": 1.0, "plan_paid": 1.0, "gross_drug_cost": 2.0}
    rows = [
        dict(base, claim_id="A", claim_status="paid", paid_date=D(2024, 1, 2), arrival_ts=TS(2024, 1, 2)),
        dict(base, claim_id="A2", original_claim_id="A", claim_status="adjusted", paid_date=D(2024, 1, 5),
             arrival_ts=TS(2024, 1, 5), quantity=3.0),
        dict(base, claim_id="A3", original_claim_id="A2", claim_status="adjusted", paid_date=D(2024, 1, 9),
             arrival_ts=TS(2024, 1, 9), quantity=4.0),
        dict(base, claim_id="B", claim_status="paid", paid_date=D(2024, 1, 2), arrival_ts=TS(2024, 1, 2)),
        dict(base, claim_id="B2", original_claim_id="B", claim_status="reversed", paid_date=D(2024, 2, 1),
             arrival_ts=TS(2024, 2, 1)),
        # made-up reversal naming a claim that is not in the feed: its own root
        dict(base, claim_id="Z", original_claim_id="missing", claim_status="reversed", paid_date=D(2024, 2, 1),
             arrival_ts=TS(2024, 2, 1)),
        dict(base, claim_id="P", claim_status="pending", paid_date=D(2024, 2, 1), arrival_ts=TS(2024, 2, 1)),
    ]
    out = {r.claim_id: r for r in net_claims(claims_df(spark, rows)).collect()}
    assert set(out) == {"A"}
    assert out["A"].version_claim_id == "A3" and out["A"].versions == 3 and out["A"].quantity == 4.0


def test_rebate_formulas(spark):
    df = spark.createDataFrame([
        ("PER_30_DAY_SCRIPT", 3.0, None, 90, 100.0, 10.0),
        ("PERCENT_GROSS_COST", 0.1, None, 30, 250.0, 10.0),
        ("PER_UNIT", 0.5, None, 30, 100.0, 12.0),
        ("PMPM_GUARANTEE", 0.0, 1200.0, 30, 100.0, 10.0),
        ("PMPM_GUARANTEE", 0.0, None, 30, 100.0, 10.0),
        (None, None, None, 30, 100.0, 10.0),
        ("PER_UNIT", -1.0, None, 30, 100.0, 10.0),
    ], "b string, r double, g double, d int, gross double, q double")
    got = df.select(invoice_rebate("b", "r", "g", "d", "gross", "q").alias("e"),
                    claim_rebate("b", "r", "d", "gross", "q").alias("c")).collect()
    assert [x.e for x in got] == [9.0, 25.0, 6.0, 100.0, 0.0, 0.0, 0.0]
    assert [x.c for x in got] == [9.0, 25.0, 6.0, None, None, None, -10.0]


def test_in_force_null_end_open_null_start_never(spark):
    df = spark.createDataFrame([
        (D(2024, 1, 1), None, D(2030, 1, 1)), (D(2024, 1, 1), D(2024, 6, 30), D(2024, 6, 30)),
        (D(2024, 1, 1), D(2024, 6, 30), D(2024, 7, 1)), (None, None, D(2024, 1, 1)),
    ], "s date, e date, d date")
    assert [r[0] for r in df.select(in_force("s", "e", "d")).collect()] == [True, True, False, False]


def test_quarter_helpers(spark):
    df = spark.createDataFrame([("2024-Q1",), ("2025-Q4",), ("Q3-2024",), ("2024Q3",), ("2024-Q5",), (None,)], "q string")
    rows = df.select(quarter_index("q").alias("i"), quarter_start("q").alias("s"), quarter_end("q").alias("e")).collect()
    assert rows[0].i == 2024 * 4 and rows[0].s == D(2024, 1, 1) and rows[0].e == D(2024, 3, 31)
    assert rows[1].e == D(2025, 12, 31)
    assert all(r.i is None and r.e is None for r in rows[2:])


def test_normalize_ndc(spark):
    cases = {"12345678901": "12345678901", " 12345678901 ": "12345678901", "1234-5678-90": "01234567890",
             "12345-678-90": "12345067890", "12345-6789-1": "12345678901", "1234567890": None,
             "12345-6789-012": None, "1234A678901": None, "12345/6789/01": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r.raw: r.n for r in df.select("raw", normalize_ndc(F.col("raw")).alias("n")).collect()}
    assert got == cases


def test_leakage_rules_thresholds_and_nulls(spark):
    inv = spark.createDataFrame([
        (1, "2024-Q1", "M", "11111111111", "G1", None, 100.0, 0.0, 0.0),     # missing
        (2, "2024-Q1", "M", "99999999999", "G1", None, 100.0, 100.0, 0.0),   # unmapped
        (3, "2024-Q1", "M", "11111111111", "G1", None, 100.0, 49.0, 5.0),    # collapse + dispute
        (4, "2024-Q1", "M", "11111111111", "G1", None, 100.0, 50.0, 0.0),    # realization exactly 0.5: no hit
        (5, "2024-Q1", "M", "11111111111", "G1", None, 10.0, 1.0, 0.0),      # expected not above 10
        (6, "2024-Q1", "M", "11111111111", "G1", None, 100.0, None, 0.0),    # null actual: no rule
        (7, "2024-Q1", "M", "11111111111", "G1", None, 0.0, 0.0, 0.0),       # expected 0: not a line
    ], "invoice_id long, invoice_quarter string, manufacturer string, ndc11 string, client_id string, "
       "channel string, expected_rebate double, actual_rebate double, disputed_rebate double")
    drugs = spark.createDataFrame([("11111111111",)], "ndc11 string")
    hits = sorted((r.invoice_id, r.anomaly_type, r.impact) for r in leakage_rule_hits(inv, drugs).collect())
    assert hits == [(1, "MISSING_REBATE", 100.0), (2, "UNMAPPED_NDC", 100.0), (3, "DISPUTE_SPIKE", 5.0),
                    (3, "REBATE_YIELD_COLLAPSE", 51.0)]


def test_record_constraints_reject_and_accept(spark):
    inv = spark.createDataFrame([
        ("2024-Q1", "10000000001", 100.0, 50.0, 48.0, 0.0, 48.0),
        ("Q1-2024", "10000000001", 100.0, 50.0, 48.0, 0.0, 48.0),
        ("2024-Q2", "1000000001", 100.0, 50.0, 48.0, 0.0, 200.0),
        ("2024Q3", "10000000001", 100.0, -1.0, None, 0.0, 48.0),
    ], "invoice_quarter string, ndc11 string, invoiced_utilization double, expected_rebate double, "
       "actual_rebate double, disputed_rebate double, paid_rebate double")
    valid, rejected = validate_records(inv, "rebate_invoices")
    assert valid.count() == 1
    rules = {r.invoice_quarter: sorted(r.violations) for r in rejected.collect()}
    assert rules["Q1-2024"] == ["quarter_format"]
    assert rules["2024-Q2"] == ["ndc_format", "paid_over_actual"]
    assert rules["2024Q3"] == ["amount_negative", "amount_null", "quarter_format"]


def test_group_quantiles_match_numpy_with_a_hot_group(spark):
    rng = np.random.default_rng(7)
    rows = [("hot", float(x)) for x in rng.normal(size=3000)] + [("cold", float(x)) for x in rng.normal(size=7)]
    rows += [(None, 1.0), (None, 3.0), ("cold", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r for r in group_quantiles(df, ["g"], "v", {"q1": 0.25, "m": 0.5, "q3": 0.75}).collect()}
    for g in ["hot", "cold", None]:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for name, p in [("q1", 0.25), ("m", 0.5), ("q3", 0.75)]:
            assert math.isclose(getattr(got[g], name), float(np.quantile(vals, p)), rel_tol=1e-12, abs_tol=1e-12)
        assert got[g].n == len(vals)


def test_running_totals_give_global_ranks(spark):
    df = spark.createDataFrame([(i % 7, float(i)) for i in range(200)], "k int, v double").repartition(6)
    out = running_totals(df, [F.col("v").desc()], ["k"]).orderBy("_rank").collect()
    assert [r._rank for r in out] == list(range(1, 201))
    assert out[-1]._cum_k == sum(i % 7 for i in range(200))


def test_top_n_per_group_handles_ties_and_hot_groups(spark):
    rows = [("hot", f"c{i:04d}", float(i % 10)) for i in range(500)] + [("cold", "x", 1.0)]
    df = spark.createDataFrame(rows, "g string, id string, v double")
    out = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 3).collect()
    got = sorted((r.g, r.rank, r.id) for r in out)
    assert got == [("cold", 1, "x"), ("hot", 1, "c0009"), ("hot", 2, "c0019"), ("hot", 3, "c0029")]


def test_offending_rows_match_the_failed_counts(spark, odd_dir):
    from rebatescope.plans.quality import dataset_check_offenders, validate_rebate_dataset
    checks = {r.check: r for r in validate_rebate_dataset(spark, odd_dir).collect()}
    for name in ["claim_null_keys", "future_claims", "utilization_reconciles", "claim_ndc_in_drugs"]:
        assert dataset_check_offenders(spark, odd_dir, name).count() == checks[name].n_failed


def test_claims_without_an_original_spread_over_tasks(spark):
    from rebatescope.operators.claims import with_original
    claims = spark.range(1000).selectExpr("concat('C', id) as claim_id", "case id when 5 then 'C7' when 6 then 'gone' end as original_claim_id")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = with_original(claims, claims, "found").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) == 1000 and [(r.claim_id, r.found) for r in rows if r.found] == [("C5", "C7")]
    tasks = [r.task for r in rows]
    assert max(tasks.count(t) for t in set(tasks)) < 300


def test_claim_feed_is_freed_of_repeats_once(spark, sf_small):
    """The report counts the claims that the load stored, also one without an id and claims that came twice."""
    from rebatescope.operators.quality import net_count_check, validate_claim_feed
    from rebatescope.sources.tables import Tables
    t = Tables(spark, sf_small)
    some = t.rx_claims.limit(50)
    claims = t.rx_claims.unionByName(some).unionByName(some.limit(1).withColumn("claim_id", F.lit(None).cast("string")))
    valid, bad = validate_claim_feed(claims)
    for part in (valid, bad):
        assert "Window" not in part._jdf.queryExecution().executedPlan().toString()
    loaded = valid.unionByName(bad.drop("broken_rules"))
    assert loaded.count() == claims.select("claim_id").distinct().count()
    got, want = net_count_check(loaded, t.rebate_invoices, unique=True), net_count_check(claims, t.rebate_invoices)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
