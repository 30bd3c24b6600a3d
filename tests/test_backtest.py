"""Plant defects, then detect them; untouched rows stay unchanged; draws repeat."""

from __future__ import annotations

from pyspark.sql import functions as F

from rebatescope.operators import inject
from rebatescope.operators.leakage import leakage_rule_hits
from rebatescope.operators.reports import top_volume_pairs
from rebatescope.plans import backtest
from rebatescope.sources.tables import Tables


def test_missing_rebate_changes_only_chosen_keys(spark, sf_small):
    t = Tables(spark, sf_small)
    r = inject.inject_missing_rebate(t.rebate_invoices, t.anomaly_labels, t.rebate_contracts, t.drugs, count=5)
    planted = r.planted.collect()
    assert len(planted) == 5
    keys = {(p.ndc11, p.client_id, p.quarter) for p in planted}
    before = {x.invoice_id: x for x in t.rebate_invoices.collect()}
    for x in r.invoices.collect():
        old = before[x.invoice_id]
        if (x.ndc11, x.client_id, x.invoice_quarter) in keys:
            assert x.actual_rebate == 0 and x.paid_rebate == 0 and x.disputed_rebate == 0
        else:
            assert (x.actual_rebate, x.paid_rebate, x.disputed_rebate) == (old.actual_rebate, old.paid_rebate, old.disputed_rebate)
    assert r.labels.count() == t.anomaly_labels.count() + 5
    hits = leakage_rule_hits(r.invoices, t.drugs).where(F.col("anomaly_type") == "MISSING_REBATE")
    found = {(h.ndc11, h.client_id, h.invoice_quarter) for h in hits.collect()}
    assert keys <= found


def test_draws_do_not_depend_on_partitioning(spark, sf_small):
    t = Tables(spark, sf_small)
    a = inject.inject_unit_error(t.rebate_invoices, t.anomaly_labels, t.rebate_contracts, t.drugs).planted
    b = inject.inject_unit_error(t.rebate_invoices.repartition(9), t.anomaly_labels, t.rebate_contracts,
                                 t.drugs).planted
    assert sorted(r.invoice_id for r in a.collect()) == sorted(r.invoice_id for r in b.collect())


def test_yield_collapse_uses_the_pool_and_the_target_quarter(spark, sf_small):
    t = Tables(spark, sf_small)
    pool = top_volume_pairs(t.rebate_invoices, at_least=3)
    r = inject.inject_yield_collapse(t.rebate_invoices, t.anomaly_labels, t.rebate_contracts, pool, count=3)
    pool_keys = {(p.ndc11, p.client_id) for p in pool.collect()}
    for p in r.planted.collect():
        assert (p.ndc11, p.client_id) in pool_keys and p.quarter == "2024-Q3"


def test_every_planted_type_is_detected(spark, odd_dir):
    rows = {r.anomaly_type: r for r in backtest.detector_backtest(spark, odd_dir).collect()}
    assert len(rows) == 7
    for kind, r in rows.items():
        assert r.planted > 0, kind
        assert r.found >= 1, kind
