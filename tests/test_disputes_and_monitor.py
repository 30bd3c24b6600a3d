"""Dispute packages, the monthly queue monitor and reason codes against hand-worked rows, which are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

from conftest import assert_same_rows, duckdb_rows
from rebatescope import plans
from rebatescope.operators.history import monthly_program_monitor
from rebatescope.operators.members import reference_token
from rebatescope.plans import reports
from rebatescope.sources.tables import SCHEMAS


def _table(spark, name, rows):
    names = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[name])


def test_monitor_follows_cases_from_their_first_run(spark):
    case = {"client_id": "C", "invoice_quarter": "2024-Q4"}
    lines = [{"invoice_id": i, "ndc11": n, **case} for i, n in [(1, "a"), (2, "a"), (3, "b"), (4, "c")]]
    queue = [{"team_id": "T", "run_id": run, "published_ts": datetime(2025, month, 5, 9), "rank": rank, "invoice_id": line, "rebate_gap": gap}
             for run, month, rank, line, gap in [(5, 1, 1, 1, 10.0), (5, 1, 2, 2, 5.0), (5, 1, 3, 99, 7.0), (2, 2, 1, 1, 100.0), (2, 2, 2, 3, 20.0),
                                                 (3, 4, 101, 4, 1.0)]]
    review = [{"outcome_id": i, "ndc11": n, **case, "decision": decision, "recovered_amount": amount, "ts": ts} for i, n, decision, amount, ts in [
        (1, "a", "VALID", 9.0, datetime(2025, 1, 5, 8)),      # before the case was queued
        (2, "a", "VALID", 4.0, datetime(2025, 1, 7)), (3, "a", "INVALID", 6.0, datetime(2025, 1, 8, 1)),
        (4, "b", "INVALID", None, datetime(2025, 3, 1)), (5, "c", "VALID", 0.0, datetime(2025, 5, 1))]]
    got = monthly_program_monitor(_table(spark, "published_queues", queue + queue[:1]), _table(spark, "rebate_invoices", lines),
                                  _table(spark, "case_outcomes", review)).orderBy("month").collect()
    assert [tuple(r) for r in got] == [
        ("2025-01", 1, 1, 15.0, 6.0, 0.0, 3.0, False), ("2025-02", 1, 1, 20.0, 0.0, 0.0, None, True),
        ("2025-04", 1, 1, 1.0, 0.0, None, None, False)]


def test_monitor_matches_its_statement_on_more_rows(spark, sf_small):
    tables = sf_small.replace("sf0.001", "sf0.01")
    assert_same_rows(reports.monthly_program_monitor(spark, tables), tables, plans.reference_sql("monthly_program_monitor"))


def test_packages_hold_the_claims_of_open_disputes(spark, tmp_path):
    day = date(2025, 2, 1)
    claim = {"group_id": " c1 ", "ndc11": "n", "fill_date": day, "paid_date": day, "days_supply": 30, "quantity": 10.0, "gross_drug_cost": 200.0,
             "channel": "retail", "claim_status": "paid", "member_id": "m"}
    reversal = {"claim_status": "reversed", "paid_date": date(2025, 3, 1)}
    claims = [{"claim_id": "1"}, {"claim_id": "1", "quantity": 99.0, "late": 1}, {"claim_id": "2"}, {"claim_id": "3", "original_claim_id": "2", **reversal},
              {"claim_id": "4", "channel": "Mail"}, {"claim_id": "5", "fill_date": date(2025, 5, 1)}, {"claim_id": "6", "member_id": None},
              {"claim_id": "7", "original_claim_id": "6", "claim_status": "adjusted", "paid_date": date(2025, 3, 1), "quantity": 20.0, "member_id": None}]
    claims = [{**claim, **c, "arrival_ts": datetime(2025, 3, 2 + c.get("late", 0))} for c in claims]
    case = {"ndc11": "n", "client_id": "C1", "decision": "VALID", "dispute_status": "PENDING"}
    outcomes = [{**case, "outcome_id": 1, "invoice_quarter": "2025-Q1", "ts": datetime(2025, 6, 1)},
                {**case, "outcome_id": 2, "invoice_quarter": "2025-Q1", "ts": datetime(2025, 6, 2)},
                {**case, "outcome_id": 3, "invoice_quarter": "2025-Q2", "ts": datetime(2025, 6, 1)},
                {**case, "outcome_id": 4, "invoice_quarter": "2025-Q2", "ts": datetime(2025, 6, 2), "dispute_status": "WON"},
                {**case, "outcome_id": 5, "invoice_quarter": "2024-Q1", "ts": datetime(2025, 6, 2)}]
    start = date(2020, 1, 1)
    rows = {"rx_claims": claims, "case_outcomes": outcomes, "formulary": [],
            "drugs": [{"ndc11": "n", "brand_family": "B", "manufacturer": "other", "effective_date_start": start}],
            "rebate_contracts": [{"contract_id": 8, "contract_seq": 1, "manufacturer": "Maker", "brand_family": "b", "client_id": "C1", "rebate_basis": "PER_UNIT",
                                  "rebate_rate": 1.5, "channel_exclusions": ["mail"], "effective_date_start": start}],
            "rebate_invoices": [{"invoice_id": 1, "ndc11": "n", "client_id": "C1", "invoice_quarter": "2025-Q1", "expected_rebate": 50.0, "actual_rebate": 5.0}]}
    for name, table in rows.items():
        _table(spark, name, table).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = reports.dispute_packages(spark, str(tmp_path), secret="a made-up secret").orderBy("claim_id").collect()
    token = reference_token("a made-up secret", "m")
    assert [(r.manufacturer, r.claim_id, r.member_token, r.quantity, float(r.expected_rebate)) for r in got] == [
        ("Maker", "1", token, 10.0, 15.0), ("Maker", "7", None, 20.0, 30.0)]


def test_packages_cover_every_netted_eligible_claim(spark, sf_small):
    tables = sf_small.replace("sf0.001", "sf0.01")
    got = reports.dispute_packages(spark, tables, secret="a made-up secret")
    assert "member_id" not in got.columns
    sql = f"""WITH cases AS (
        SELECT * FROM case_outcomes QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11, client_id, invoice_quarter ORDER BY ts DESC, outcome_id DESC) = 1
      ), n AS (SELECT * FROM ({plans.reference_sql("net_claims")}) WHERE claim_status = 'paid'
      ), e AS (SELECT * FROM ({plans.reference_sql("resolve_eligibility")}) WHERE eligible)
      SELECT n.version_claim_id, e.contract_id, e.applied_rate FROM n JOIN e ON e.claim_id = n.version_claim_id
      JOIN cases c ON c.ndc11 = n.ndc11 AND c.client_id = UPPER(TRIM(n.group_id))
       AND c.invoice_quarter = YEAR(n.fill_date) || '-Q' || QUARTER(n.fill_date)
      WHERE c.decision = 'VALID' AND c.dispute_status = 'PENDING'"""
    paid = spark.read.parquet(f"{tables}/rx_claims.parquet").where("claim_status = 'paid'").select("claim_id")
    rows = got.join(paid, "claim_id", "left_semi").select("claim_id", "contract_id", "applied_rate").collect()
    want = duckdb_rows(tables, sql)[1]
    assert len(want) > 0 and sorted(map(tuple, rows)) == sorted(want)
