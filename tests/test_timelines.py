"""Timelines of dated records, contract history and restated quarters on small hand-worked tables (all made up)."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from rebatescope.operators.pricing import price_paid_claims, resolve_eligibility
from rebatescope.operators.restatement import restate_quarters
from rebatescope.operators.timelines import contract_history, timeline
from rebatescope.sources.tables import SCHEMAS


def _d(text):
    return date.fromisoformat(text) if text else None


def _table(spark, name, rows):
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(row.get(f) for f in fields) for row in rows], SCHEMAS[name])


def _claim(claim_id, fill, paid=None, status="paid", original=None, quantity=10.0, arrival=None):
    return {"claim_id": claim_id, "original_claim_id": original, "group_id": " c1 ", "ndc11": "N1", "fill_date": _d(fill), "paid_date": _d(paid or fill),
            "arrival_ts": arrival or datetime.fromisoformat(paid or fill), "days_supply": 30, "quantity": quantity, "gross_drug_cost": 100.0,
            "plan_paid": 90.0, "claim_status": status}


def _drug(start, end, brand):
    return {"ndc11": "N1", "brand_family": brand, "manufacturer": "M", "effective_date_start": _d(start), "effective_date_end": _d(end)}


def _contract(i, seq, start, end, rate=1.0, basis="PER_UNIT", client="C1", brand="Alpha"):
    return {"contract_id": i, "contract_seq": seq, "manufacturer": "M", "brand_family": brand, "client_id": client, "effective_date_start": _d(start),
            "effective_date_end": _d(end), "rebate_basis": basis, "rebate_rate": rate, "channel_exclusions": [], "lob_exclusions": [], "requires_preferred": False}


def test_every_day_has_the_first_record_in_force(spark):
    import random
    r, day = random.Random(3), date(2024, 1, 1)
    spans = []
    for i in range(120):
        start = day + timedelta(r.randint(0, 40)) if i % 9 else None
        end = (start or day) + timedelta(r.randint(-2, 25)) if i % 7 else None
        spans.append((r.choice("ab"), i, r.randint(0, 5), start, end))
    rows = spark.createDataFrame(spans + spans[:10], "k string, id int, seq int, s date, e date")
    got = timeline(rows, ["k"], ["seq", "id"], ["id"], "s", "e").collect()
    for key in "ab":
        for n in range(-3, 80):
            on = day + timedelta(n)
            live = sorted((seq, i) for k, i, seq, s, e in spans if k == key and s and s <= on and (e is None or on <= e))
            found = [g for g in got if g.k == key and g.valid_from <= on and (g.valid_to is None or on <= g.valid_to)]
            assert [(g.record.id, g.matches) for g in found] == ([(live[0][1], len(live))] if live else [])


def test_a_short_drug_version_inside_a_longer_one(spark):
    drugs = _table(spark, "drugs", [_drug("2024-01-01", None, "Alpha"), _drug("2024-02-01", "2024-02-10", "Beta")])
    claims = _table(spark, "rx_claims", [_claim("before", "2024-01-15"), _claim("inside", "2024-02-10"), _claim("after", "2024-02-11")])
    contracts = _table(spark, "rebate_contracts", [_contract(1, 1, "2024-01-01", None)])
    formulary = _table(spark, "formulary", [])
    priced = {r.claim_id: (r.brand_family, r.contract_id) for r in price_paid_claims(claims, drugs, formulary, contracts).collect()}
    assert priced == {"before": ("Alpha", 1), "inside": ("Beta", None), "after": ("Alpha", 1)}
    eligible = {r.claim_id: r.eligible for r in resolve_eligibility(claims, drugs, formulary, contracts).collect()}
    assert eligible == {"before": True, "inside": False, "after": True}


def test_contract_history(spark):
    contracts = _table(spark, "rebate_contracts", [
        _contract(1, 2, "2024-01-01", "2024-06-30", 2.0), _contract(2, 1, "2024-03-01", "2024-03-31", 3.0, brand=" ALPHA "),
        _contract(3, 1, "2024-07-11", None, 4.0), _contract(4, 3, "2024-08-01", "2024-08-02", 9.0),
        _contract(5, 1, None, None), _contract(6, 1, "2024-05-01", "2024-04-01"), _contract(7, 1, "2024-01-01", "2024-01-31", 0.1, "PERCENT_GROSS_COST", client="")])
    got = [tuple(r) for r in contract_history(contracts).orderBy("client_id", "valid_from").collect()]
    assert got == [
        ("alpha", "", _d("2024-01-01"), _d("2024-01-31"), 7, "PERCENT_GROSS_COST", 0.1, False, None, None),
        ("alpha", "C1", _d("2024-01-01"), _d("2024-02-29"), 1, "PER_UNIT", 2.0, False, None, None),
        ("alpha", "C1", _d("2024-03-01"), _d("2024-03-31"), 2, "PER_UNIT", 3.0, True, 0, 0.5),
        ("alpha", "C1", _d("2024-04-01"), _d("2024-06-30"), 1, "PER_UNIT", 2.0, False, 0, 2 / 3 - 1),
        ("alpha", "C1", _d("2024-07-11"), None, 3, "PER_UNIT", 4.0, True, 10, 1.0)]


def test_restated_quarter_with_chains_across_the_cutoff(spark):
    claims = [
        _claim("plain", "2024-01-10"), _claim("late", "2024-01-11", "2024-06-01"),
        # adjusted in time, then reversed after the cutoff
        _claim("a1", "2024-02-01"), _claim("a2", "2024-02-01", "2024-03-01", "adjusted", "a1", 20.0), _claim("a3", "2024-02-01", "2024-06-02", "reversed", "a2"),
        # the original arrives after the cutoff, so until then the adjustment stands alone
        _claim("b2", "2024-02-05", "2024-03-05", "adjusted", "b1", 30.0), _claim("b1", "2024-02-05", "2024-07-01", quantity=5.0),
        # moved into the next quarter by a late adjustment
        _claim("m1", "2024-03-30"), _claim("m2", "2024-04-02", "2024-06-03", "adjusted", "m1", 40.0)]
    claims += [claims[0], claims[0] | {"arrival_ts": datetime(2025, 1, 1), "quantity": 999.0}]
    invoices = [{"invoice_id": i, "invoice_quarter": q, "ndc11": "N1", "client_id": "C1", "cutoff_date": _d(c)}
                for i, (q, c) in enumerate([("2024-Q1", "2024-05-15"), ("2024-Q1", "2024-06-15"), ("2024-Q2", "2024-08-15"), ("Q3-2024", "2024-09-01")])]
    got = restate_quarters(_table(spark, "rx_claims", claims), _table(spark, "drugs", [_drug("2024-01-01", None, "Alpha")]),
                           _table(spark, "rebate_contracts", [_contract(1, 1, "2024-01-01", None)]), _table(spark, "rebate_invoices", invoices))
    rows = {r.quarter: (r.claims_at_cutoff, r.claims_now, r.units_at_cutoff, r.units_now, float(r.adjustment), r.restated) for r in got.collect()}
    # at the cutoff: plain, a2, b2, m1; now: plain, late and b1, whose payment is the family's latest
    assert rows == {"2024-Q1": (4, 3, 70.0, 25.0, -45.0, True), "2024-Q2": (1, 1, 40.0, 40.0, 0.0, False)}
