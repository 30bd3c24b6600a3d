"""Recovery, queue history and stored-model jobs against hand-worked rows, which are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from conftest import assert_same_rows
from rebatescope import plans
from rebatescope.operators.drift import contract_rate_drift
from rebatescope.operators.history import audit_queue_history
from rebatescope.operators.recovery import recovery_by_pattern
from rebatescope.plans.catalog import JOBS
from rebatescope.sources.tables import SCHEMAS


def _table(spark, name, rows):
    names = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[name])


@pytest.mark.parametrize("name", ["audit_queue_history", "case_audit_trail", "recovery_net_value", "contract_rate_drift"])
def test_jobs_match_their_statement_on_more_rows(spark, sf_small, name):
    tables = sf_small.replace("sf0.001", "sf0.01")
    assert_same_rows(JOBS[name](spark, tables), tables, plans.reference_sql(name))


def test_a_returning_line_is_added_again(spark):
    runs = [(9, 1, [1, 2]), (4, 2, [2]), (7, 3, [1, 2])]  # run ids do not follow time
    rows = [{"run_id": run, "team_id": "A", "published_ts": datetime(2025, month, 1), "rank": i + 1, "invoice_id": line}
            for run, month, lines in runs for i, line in enumerate(lines)]
    got = {(r.run_id, r.invoice_id): (r.change, r.previous_run_id, r.rank, r.previous_rank)
           for r in audit_queue_history(_table(spark, "published_queues", rows + rows[:1])).collect()}
    assert got == {(9, 1): ("ADDED", None, 1, None), (9, 2): ("ADDED", None, 2, None), (4, 1): ("DROPPED", 9, None, 1),
                   (4, 2): ("KEPT", 9, 1, 2), (7, 1): ("ADDED", 4, 1, None), (7, 2): ("KEPT", 4, 2, 1)}


def test_the_largest_lead_names_the_pattern(spark):
    case = {"client_id": "C", "invoice_quarter": "2025-Q1", "decision": "VALID", "ts": datetime(2025, 5, 1)}
    outcomes = _table(spark, "case_outcomes", [case | {"outcome_id": i, "ndc11": n, "disputed_amount": 10.0, "recovered_amount": 5.0 * i}
                                               for i, n in enumerate("abc")])
    leads = spark.createDataFrame([("SMALL", "a", "C", "2025-Q1", 1.0), ("SHARED", "a", None, "2025-Q1", 2.0), ("UNKNOWN", "a", "C", "2025-Q1", None),
                                   ("B", "b", "C", "2025-Q1", 3.0), ("A", "b", "C", "2025-Q1", 3.0)],
                                  "pattern string, ndc11 string, client_id string, quarter string, estimated_gap double")
    got = recovery_by_pattern(outcomes, _table(spark, "rebate_invoices", []), _table(spark, "drugs", []), leads).collect()
    assert {r.pattern: (r.cases, r.recovered, r.share) for r in got} == {
        "SHARED": (1, 0.0, 0.0), "A": (1, 5.0, 5 / 15), "NONE": (1, 10.0, 10 / 15)}


def test_a_quarter_without_volume_ends_a_drift(spark):
    drugs = _table(spark, "drugs", [{"ndc11": "1", "brand_family": "b", "effective_date_start": date(2020, 1, 1)}])
    contracts = _table(spark, "rebate_contracts", [{"contract_id": 1, "contract_seq": 1, "brand_family": "B ", "client_id": "C", "rebate_rate": 2.0,
                                                    "rebate_basis": "PER_UNIT", "effective_date_start": date(2020, 1, 1)}])
    paid = {"2024-Q3": (10.0, 30.0), "2024-Q4": (10.0, 40.0), "2025-Q1": (0.0, 40.0), "2025-Q2": (10.0, 40.0), "2025-Q3": (10.0, 5.0)}
    invoices = _table(spark, "rebate_invoices", [{"invoice_id": i, "invoice_quarter": q, "ndc11": "1", "client_id": "C", "invoiced_utilization": units,
                                                  "actual_rebate": dollars} for i, (q, (units, dollars)) in enumerate(paid.items())])
    got = contract_rate_drift(invoices, _table(spark, "rx_claims", []), drugs, contracts).collect()
    assert [tuple(r) for r in got] == [(1, "2024-Q3", "2024-Q4", 2, "OVER", 2.0, 3.5, 30.0)]


def test_run_report_accounts_for_every_row(spark, sf_small):
    got = {r.metric: r.value for r in JOBS["run_report"](spark, sf_small).collect()}
    assert got["rows_read"] == got["rows_repeated"] + got["claims_kept"] + got["claims_quarantined"]
