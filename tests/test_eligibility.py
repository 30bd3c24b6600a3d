"""Eligibility reasons on hand-built claims, contracts and formulary rows."""

from __future__ import annotations

import datetime as dt

from rebatescope.operators.pricing import resolve_eligibility
from rebatescope.sources.tables import SCHEMAS

D = dt.date
TS = dt.datetime


def _df(spark, table, rows):
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def test_reasons_and_rates(spark):
    base = {"fill_date": D(2024, 5, 1), "paid_date": D(2024, 5, 2), "arrival_ts": TS(2024, 5, 2), "days_supply": 30,
            "quantity": 1.0, "plan_paid": 10.0, "gross_drug_cost": 20.0, "claim_status": "paid",
            "ndc11": "11111111111", "line_of_business": "Commercial"}
    claims = _df(spark, "rx_claims", [
        dict(base, claim_id="OK", group_id=" g1 ", channel="Retail "),
        dict(base, claim_id="CH", group_id="G1", channel=" MAIL"),
        dict(base, claim_id="LOB", group_id="G2", channel="retail", line_of_business="Medicaid"),
        dict(base, claim_id="NP", group_id="G3", channel="retail"),
        dict(base, claim_id="NPR", group_id="G4", channel="retail"),
        dict(base, claim_id="UNK", group_id="G1", channel="retail", ndc11="99999999999"),
        dict(base, claim_id="NOCH", group_id="G1", channel=None),
    ])
    drugs = _df(spark, "drugs", [{"ndc11": "11111111111", "brand_family": "Alpha", "manufacturer": "M",
                                  "gpi_class": "01", "specialty_flag": False, "package_size": 30.0,
                                  "effective_date_start": D(2020, 1, 1), "launch_date": D(2020, 1, 1)}])
    k = {"manufacturer": "M", "effective_date_start": D(2024, 1, 1), "rebate_basis": "PER_UNIT", "rebate_rate": 2.0,
         "lob_exclusions": [], "requires_preferred": False}
    contracts = _df(spark, "rebate_contracts", [
        dict(k, contract_id=1, contract_seq=1, brand_family="ALPHA ", client_id="G1", channel_exclusions=["mail"]),
        dict(k, contract_id=2, contract_seq=2, brand_family="alpha", client_id="G1", channel_exclusions=[]),
        dict(k, contract_id=3, contract_seq=1, brand_family="Alpha", client_id="", channel_exclusions=[],
             lob_exclusions=["Medicaid"], requires_preferred=True),
        dict(k, contract_id=4, contract_seq=1, brand_family="Alpha", client_id="G4", channel_exclusions=[],
             requires_preferred=True, nonpreferred_rate=0.5),
    ])
    formulary = _df(spark, "formulary", [
        {"client_id": "G3", "ndc11": "11111111111", "tier": 4, "preferred_flag": False, "pa_required": False,
         "st_required": False, "ql_required": False, "effective_date_start": D(2024, 1, 1)}])
    out = {r.claim_id: r for r in resolve_eligibility(claims, drugs, formulary, contracts).collect()}
    assert out["OK"].contract_id == 1 and out["OK"].match_count == 2 and out["OK"].ambiguous
    assert out["OK"].eligible and out["OK"].applied_rate == 2.0
    assert out["CH"].reason == "CHANNEL_EXCLUDED" and not out["CH"].eligible and out["CH"].applied_rate is None
    assert out["LOB"].contract_id == 3 and out["LOB"].reason == "LOB_EXCLUDED"
    assert out["NP"].reason == "NOT_PREFERRED"
    assert out["NPR"].eligible and out["NPR"].applied_rate == 0.5
    assert out["UNK"].reason == "NO_CONTRACT" and out["UNK"].match_count == 0
    assert out["NOCH"].eligible
