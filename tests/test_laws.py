"""Laws the reports must keep on real tables: shares add up, grains agree, every claim lands once."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_root
from rebatescope.plans.catalog import JOBS


def _sf(name="sf0.01"):
    return str(data_root() / name)


def test_channel_shares_sum_to_one(spark):
    s = JOBS["channel_share"](spark, _sf())
    sums = s.where(F.col("share").isNotNull()).groupBy("ndc11", "client_id", "quarter").agg(F.sum("share").alias("t"))
    assert sums.where(F.abs(F.col("t") - 1.0) > 1e-9).count() == 0


def test_claim_feed_splits_every_claim_once(spark, tmp_path):
    from rebatescope.operators.quality import validate_claim_feed
    from rebatescope.sources.tables import Tables
    rx = Tables(spark, _sf("odd")).rx_claims
    valid, bad = validate_claim_feed(rx)
    ids = rx.select("claim_id").distinct().count()
    assert valid.count() + bad.count() == ids
    assert valid.join(bad, "claim_id", "inner").count() == 0
    assert bad.where(F.size("broken_rules") == 0).count() == 0


def test_ndc_normalisation_is_idempotent(spark):
    from rebatescope.operators.quality import normalize_ndc
    out = JOBS["normalize_ndc_codes"](spark, _sf("odd")).where("is_valid")
    again = out.select("ndc11", normalize_ndc(F.col("ndc11")).alias("n2"))
    assert again.where(F.col("ndc11") != F.col("n2")).count() == 0
