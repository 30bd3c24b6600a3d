"""Laws of the load-test generators: exact counts, repeatable draws and the stated shares."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_root
from rebatescope.operators import derive
from rebatescope.sources.tables import Tables


def test_expand_claims_counts_shares_and_repeats(spark):
    sf = str(data_root() / "sf0.1")
    claims = Tables(spark, sf).rx_claims
    vol = derive.claim_volumes_by_ndc(claims)
    out = derive.expand_claims(vol, seed=7).checkpoint()
    got = {r.ndc11: r.n for r in out.groupBy("ndc11").agg(F.count(F.lit(1)).alias("n")).collect()}
    want = {r.ndc11: r.claim_count for r in vol.collect()}
    assert got == want
    n = out.count()
    assert n >= 100_000 and out.select("claim_id").distinct().count() == n
    shares = {r.channel: r.c / n for r in out.groupBy("channel").agg(F.count(F.lit(1)).alias("c")).collect()}
    for ch, p in {"retail": 0.70, "mail": 0.20, "specialty": 0.10}.items():
        assert abs(shares[ch] - p) <= 0.01
    status = {r.claim_status: r.c / n for r in out.groupBy("claim_status").agg(F.count(F.lit(1)).alias("c")).collect()}
    for st, p in {"paid": 0.92, "reversed": 0.02, "adjusted": 0.03, "pending": 0.03}.items():
        assert abs(status[st] - p) <= 0.01
    mean_q = out.agg(F.avg("quantity")).first()[0]
    assert abs(mean_q - 30.0) / 30.0 <= 0.02
    again = derive.expand_claims(vol.repartition(3), seed=7)
    assert again.exceptAll(out).count() == 0


def test_formulary_covers_exactly_seventy_percent(spark, sf_small):
    t = Tables(spark, sf_small)
    f = derive.derive_formulary(t.rx_claims, t.drugs)
    pairs = (t.rx_claims.where(F.col("ndc11").rlike(r"\A[0-9]{11}\z"))
             .select(F.upper(F.trim("group_id")).alias("c"), "ndc11").distinct().count())
    assert f.count() == int(0.7 * pairs)
    assert f.where(F.col("preferred_flag") != (F.col("tier") <= 2)).count() == 0


def test_contracts_cover_distinct_clients(spark, sf_small):
    t = Tables(spark, sf_small)
    k = derive.derive_contracts(t.drugs, t.rx_claims)
    assert k.select("contract_id").distinct().count() == k.count()
    dup = k.groupBy("manufacturer", "brand_family", "client_id", "contract_seq").count().where("count > 1").count()
    assert dup == 0
    assert k.where(F.col("rebate_basis").isNull()).count() == 0


def test_drug_master_brands_span_five_codes(spark, sf_small):
    d = derive.derive_drugs(Tables(spark, sf_small).rx_claims)
    sizes = [r.n for r in d.groupBy("brand_family").agg(F.count(F.lit(1)).alias("n")).collect()]
    assert max(sizes) <= 5 and sum(sizes) == d.count()
    assert d.where(F.col("effective_date_end") <= F.col("effective_date_start")).count() == 0
