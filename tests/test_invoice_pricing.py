"""Invoice pricing against known values for every contract basis."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from rebatescope.operators.pricing import price_invoices
from rebatescope.sources.tables import SCHEMAS

D = dt.date
TS = dt.datetime


def _df(spark, table, rows):
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def test_expected_rebate_by_basis_and_repeatable_noise(spark):
    claims = []
    for i, (ndc, client) in enumerate([("10000000001", "G1"), ("10000000002", "G1"), ("10000000003", "G1"),
                                       ("10000000004", "G1"), ("10000000005", "G1")]):
        for j in range(2):
            claims.append({"claim_id": f"C{i}{j}", "group_id": client, "ndc11": ndc, "fill_date": D(2024, 2, 1),
                           "arrival_ts": TS(2024, 2, 2), "days_supply": 45, "quantity": 10.0, "gross_drug_cost": 100.0,
                           "claim_status": "paid" if j == 0 else "reversed"})
    claims.append(dict(claims[0], arrival_ts=TS(2024, 3, 1), quantity=999.0))  # a late repeat of C00: ignored
    rx = _df(spark, "rx_claims", claims)
    drugs = _df(spark, "drugs", [{"ndc11": f"1000000000{i}", "brand_family": f"B{i}", "manufacturer": "M",
                                  "gpi_class": "01", "specialty_flag": False, "package_size": 30.0,
                                  "effective_date_start": D(2020, 1, 1), "launch_date": D(2020, 1, 1)} for i in range(1, 6)])
    base = {"manufacturer": "M", "client_id": "G1", "effective_date_start": D(2024, 1, 1), "channel_exclusions": [],
            "lob_exclusions": [], "requires_preferred": False}
    contracts = _df(spark, "rebate_contracts", [
        dict(base, contract_id=1, contract_seq=1, brand_family="B1", rebate_basis="PER_30_DAY_SCRIPT", rebate_rate=3.0),
        dict(base, contract_id=9, contract_seq=2, brand_family="B1", rebate_basis="PER_UNIT", rebate_rate=100.0),
        dict(base, contract_id=2, contract_seq=1, brand_family="B2", rebate_basis="PERCENT_GROSS_COST", rebate_rate=0.1),
        dict(base, contract_id=3, contract_seq=1, brand_family="B3", rebate_basis="PER_UNIT", rebate_rate=0.5),
        dict(base, contract_id=4, contract_seq=1, brand_family="B4", rebate_basis="PMPM_GUARANTEE", rebate_rate=0.0,
             minimum_guarantee=1200.0),
    ])
    out = {r.ndc11: r for r in price_invoices(rx, drugs, contracts, seed=7).collect()}
    # two claims of 45 days each: 90 days = 3 scripts of 30
    assert out["10000000001"].expected_rebate == Decimal("9.00")
    assert out["10000000002"].expected_rebate == Decimal("20.00")   # 10% of 200 gross
    assert out["10000000003"].expected_rebate == Decimal("10.00")   # 0.5 per unit, 20 units
    assert out["10000000004"].expected_rebate == Decimal("100.00")  # a twelfth of the guarantee
    assert out["10000000005"].expected_rebate == Decimal("0.00") and out["10000000005"].rebate_basis is None
    for r in out.values():
        assert r.invoice_quarter == "2024-Q1" and r.invoiced_utilization == Decimal("20.0000")
        assert r.expected_rebate * Decimal("0.95") - Decimal("0.01") <= r.actual_rebate
        assert r.actual_rebate <= r.expected_rebate * Decimal("1.05") + Decimal("0.01")
        assert r.paid_rebate == r.actual_rebate and r.disputed_rebate == 0
    again = {r.ndc11: r.actual_rebate for r in price_invoices(rx.repartition(3), drugs, contracts, seed=7).collect()}
    assert again == {k: r.actual_rebate for k, r in out.items()}


def test_paid_claim_pricing_counts_overlaps_and_keeps_one_row(spark):
    from rebatescope.operators.pricing import price_paid_claims
    rx = _df(spark, "rx_claims", [
        {"claim_id": "A", "group_id": "g1 ", "ndc11": "10000000001", "fill_date": D(2024, 6, 1),
         "arrival_ts": TS(2024, 6, 2), "days_supply": 60, "quantity": 4.0, "gross_drug_cost": 50.0, "claim_status": "paid"},
        {"claim_id": "B", "group_id": "G1", "ndc11": "10000000001", "fill_date": D(2023, 6, 1),
         "arrival_ts": TS(2023, 6, 2), "days_supply": 30, "quantity": 1.0, "gross_drug_cost": 5.0, "claim_status": "paid"},
        {"claim_id": "R", "group_id": "G1", "ndc11": "10000000001", "fill_date": D(2024, 6, 1),
         "arrival_ts": TS(2024, 6, 2), "days_supply": 30, "quantity": 1.0, "gross_drug_cost": 5.0, "claim_status": "reversed"},
    ])
    drugs = _df(spark, "drugs", [
        {"ndc11": "10000000001", "brand_family": "Old", "manufacturer": "M1", "gpi_class": "01", "specialty_flag": False,
         "package_size": 30.0, "effective_date_start": D(2020, 1, 1), "effective_date_end": D(2024, 12, 31),
         "launch_date": D(2020, 1, 1)},
        # a newer version that overlaps the old one from 2024-01-01: it wins where both are in force
        {"ndc11": "10000000001", "brand_family": "New", "manufacturer": "M2", "gpi_class": "01", "specialty_flag": False,
         "package_size": 30.0, "effective_date_start": D(2024, 1, 1), "launch_date": D(2020, 1, 1)}])
    base = {"manufacturer": "M2", "client_id": "G1", "channel_exclusions": [], "lob_exclusions": [],
            "requires_preferred": False, "rebate_basis": "PER_30_DAY_SCRIPT"}
    contracts = _df(spark, "rebate_contracts", [
        dict(base, contract_id=5, contract_seq=2, brand_family="NEW", effective_date_start=D(2024, 1, 1), rebate_rate=1.0),
        dict(base, contract_id=6, contract_seq=1, brand_family="new ", effective_date_start=D(2024, 1, 1), rebate_rate=2.0),
        dict(base, contract_id=7, contract_seq=1, brand_family="New", effective_date_start=D(2025, 1, 1), rebate_rate=9.0),
    ])
    formulary = _df(spark, "formulary", [
        {"client_id": "G1", "ndc11": "10000000001", "tier": 2, "preferred_flag": True, "pa_required": False,
         "st_required": False, "ql_required": False, "effective_date_start": D(2024, 1, 1)},
        {"client_id": "G1", "ndc11": "10000000001", "tier": 2, "preferred_flag": True, "pa_required": False,
         "st_required": False, "ql_required": False, "effective_date_start": D(2024, 1, 1)}])
    out = {r.claim_id: r for r in price_paid_claims(rx, drugs, formulary, contracts).collect()}
    assert set(out) == {"A", "B"}
    a = out["A"]
    assert (a.brand_family, a.manufacturer, a.client_id, a.quarter) == ("New", "M2", "G1", "2024-Q2")
    assert a.contract_id == 6 and a.contract_matches == 2 and a.expected_rebate == Decimal("4.00")
    assert a.tier == 2 and a.preferred_flag
    b = out["B"]
    assert b.brand_family == "Old" and b.contract_id is None and b.contract_matches == 0 and b.expected_rebate is None
