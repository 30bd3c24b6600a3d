"""Long chains, huge numbers, shared values, replays and other cases that once went wrong, with known answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rebatescope.operators.claims import claim_roots, net_claims
from rebatescope.operators.derive import _padded
from rebatescope.operators.inject import inject_unmapped_ndc
from rebatescope.operators.members import tokenize_members
from rebatescope.operators.quality import contract_sanity_check
from rebatescope.operators.stats import group_quantiles
from rebatescope.sources.domain import write_domain_tables
from rebatescope.sources.tables import SCHEMAS, Tables
from rebatescope.streaming.claims import append_claims, claim_stream, each_new_batch, stream_utilization


def _claims(spark, rows):
    """Claims from (claim id, original id, status, fill date, quantity); the other columns are made up alike for all."""
    day = dt.date(2024, 1, 5)
    full = [{"claim_id": c, "original_claim_id": o, "claim_status": s, "fill_date": f, "paid_date": day + dt.timedelta(days=i),
             "arrival_ts": dt.datetime(2024, 3, 1) + dt.timedelta(minutes=i), "group_id": "G1", "ndc11": "00000000001",
             "days_supply": 30, "quantity": q, "plan_paid": 1.0, "gross_drug_cost": 2.0} for i, (c, o, s, f, q) in enumerate(rows)]
    names = SCHEMAS["rx_claims"].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], SCHEMAS["rx_claims"])


def test_long_adjustment_chain_is_one_claim(spark):
    day = dt.date(2024, 1, 1)
    rows = [("C000", None, "paid", day, 1.0)] + [(f"C{i:03d}", f"C{i - 1:03d}", "adjusted", day, float(i)) for i in range(1, 201)]
    got = net_claims(_claims(spark, rows)).collect()
    assert [(r.claim_id, r.version_claim_id, r.versions, r.quantity) for r in got] == [("C000", "C200", 201, 200.0)]


def test_claims_that_replace_each_other_belong_to_the_smallest(spark):
    links = [("B", "C"), ("C", "D"), ("D", "B"), ("A", "C"), ("Y", "X"), ("Z", "Y")]
    got = dict(claim_roots(spark.createDataFrame(links, "claim_id string, parent string")).collect())
    assert got == {"A": "B", "B": "B", "C": "B", "D": "B", "Y": "X", "Z": "X"}


def test_padding_never_cuts_a_number(spark):
    got = spark.range(1).select(_padded(F.lit(12), 5), _padded(F.lit(1_234_567_890_123), 9)).first()
    assert tuple(got) == ("00012", "1234567890123")


def test_quantiles_when_most_values_are_equal(spark):
    values = [1.0] * 990 + [float(x) for x in range(-5, 5)]
    rows = [("a", v) for v in values] + [(None, 3.0), (None, 5.0), ("b", None)]
    got = {r.k: r for r in group_quantiles(spark.createDataFrame(rows, "k string, v double"), ["k"], "v",
                                           {"low": 0.003, "mid": 0.5, "high": 0.9985}).collect()}
    assert set(got) == {"a", None} and got["a"].n == 1000 and got[None].mid == 4.0
    np.testing.assert_allclose([got["a"].low, got["a"].mid, got["a"].high], np.quantile(values, [0.003, 0.5, 0.9985]))


def test_replayed_batch_repeats_its_update(spark, tmp_path):
    landing, history, totals, checkpoint = (str(tmp_path / name) for name in ("landing", "history", "totals", "checkpoint"))
    batch = _claims(spark, [("C1", None, "paid", dt.date(2024, 2, 1), 2.0), ("C2", None, "paid", dt.date(2024, 7, 1), 3.0)])
    batch.write.parquet(landing)

    def dies(new, number):
        append_claims(new, number, history)
        raise RuntimeError("the job dies before the totals are updated")

    with pytest.raises(StreamingQueryException):
        each_new_batch(claim_stream(spark, landing), checkpoint, dies)
    assert spark.read.parquet(history).count() == 2
    got = stream_utilization(spark, landing, history, totals, checkpoint)
    assert spark.read.parquet(history).count() == 2
    assert {(r.quarter, r.claims, r.quantity) for r in got.collect()} == {("2024-Q1", 1, 2.0), ("2024-Q3", 1, 3.0)}


def test_claim_files_are_in_fill_date_order(spark, sf_small, tmp_path):
    write_domain_tables(spark, {"rx_claims": Tables(spark, sf_small).rx_claims}, str(tmp_path))
    files = list(tmp_path.glob("rx_claims.parquet/*/*.parquet"))
    assert files
    for file in files:
        days = [r.fill_date for r in spark.read.parquet(str(file)).select("fill_date").collect()]
        assert days == sorted(days)


def test_groups_without_a_brand_are_planted_too(spark, odd_dir):
    t = Tables(spark, odd_dir)
    planted = inject_unmapped_ndc(t.rebate_invoices, t.anomaly_labels, t.rebate_contracts, t.drugs, count=10 ** 6).planted
    brands = t.drugs.groupBy("ndc11").agg(F.max_by("brand_family", "effective_date_start").alias("brand_family"))
    groups = t.rebate_invoices.join(brands, "ndc11").select("manufacturer", "brand_family", "client_id").distinct()
    assert planted.count() == groups.count()


def test_contract_in_force_on_no_day_overlaps_nothing(spark):
    d = dt.date
    rows = [(1, d(2024, 1, 1), d(2024, 12, 31)), (2, d(2024, 6, 1), d(2024, 5, 1)), (3, d(2025, 1, 1), None)]
    full = [tuple({"contract_id": i, "manufacturer": "M", "brand_family": "B", "client_id": "C", "effective_date_start": s,
                   "effective_date_end": e, "rebate_basis": "PER_UNIT", "rebate_rate": 1.0}.get(n)
                  for n in SCHEMAS["rebate_contracts"].fieldNames()) for i, s, e in rows]
    assert contract_sanity_check(spark.createDataFrame(full, SCHEMAS["rebate_contracts"])).count() == 0


def test_plans_do_not_show_the_token_secret(spark, sf_small):
    secret = "made-up-test-secret"
    claims, lookup = tokenize_members(Tables(spark, sf_small).rx_claims, secret)
    for df in (claims, lookup):
        plan = df._jdf.queryExecution().toString()
        pads = [bytes(b ^ x for b in secret.encode().ljust(64, b"\0")) for x in (0x36, 0x5C)]
        assert secret not in plan and not any(p.hex().upper()[:32] in plan.upper().replace(" ", "") for p in pads)
