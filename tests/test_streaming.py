"""Streaming ingestion equals the batch result after restarts and a file delivered twice."""

from __future__ import annotations

import re
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import functions as F

from rebatescope.operators.claims import first_arrival
from rebatescope.sources.tables import Tables
from rebatescope.sources.workspace import shared_dir
from rebatescope.streaming import claims as stream


def _land(df, path):
    df.coalesce(1).write.mode("overwrite").parquet(path)


def test_ingest_equals_batch_and_survives_restart(spark, sf_small, tmp_path):
    rx = Tables(spark, sf_small).rx_claims
    months = sorted(r[0] for r in rx.select(F.date_format("arrival_ts", "yyyy-MM")).distinct().collect())
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    half = len(months) // 2
    tagged = rx.withColumn("_m", F.date_format("arrival_ts", "yyyy-MM"))
    for m in months[:half]:
        _land(tagged.where(F.col("_m") == m).drop("_m"), f"{landing}/{m}")
    stream.ingest_claims(spark, f"{landing}/*", f"{out}/history", f"{out}/ckpt", max_files_per_batch=2)
    for m in months[half:]:
        _land(tagged.where(F.col("_m") == m).drop("_m"), f"{landing}/{m}")
    _land(tagged.where(F.col("_m") == months[0]).drop("_m"), f"{landing}/{months[0]}-again")
    hist = stream.ingest_claims(spark, f"{landing}/*", f"{out}/history", f"{out}/ckpt", max_files_per_batch=2)
    batch = first_arrival(rx).select(*hist.columns)
    assert hist.count() == batch.count()
    assert hist.exceptAll(batch).count() == 0 and batch.exceptAll(hist).count() == 0


def test_utilization_stream_equals_batch_and_keeps_late_rows(spark, sf_small, tmp_path):
    rx = Tables(spark, sf_small).rx_claims
    tagged = rx.withColumn("_m", F.date_format("arrival_ts", "yyyy-MM"))
    months = sorted(r[0] for r in tagged.select("_m").distinct().collect())
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for m in months:
        _land(tagged.where(F.col("_m") == m).drop("_m"), f"{landing}/{m}")
    got = stream.stream_utilization(spark, f"{landing}/*", f"{out}/history", f"{out}/util", f"{out}/ckpt",
                                    max_files_per_batch=3)
    want = stream.utilization(first_arrival(rx))

    def r(df):
        return df.select("ndc11", "client_id", "quarter", "claims", F.round("quantity", 6).alias("q"), "days_supply",
                         F.round("gross", 6).alias("g"), "last_arrival")
    assert r(got).exceptAll(r(want)).count() == 0 and r(want).exceptAll(r(got)).count() == 0


def test_claim_sent_again_with_another_fill_date_counts_once(spark, tmp_path):
    """Made-up claims: C1 is corrected a quarter later, C2 comes twice in one file, C3 after a restart."""
    def claim(claim_id, fill, arrival, quantity):
        row = dict.fromkeys(stream.CLAIM_SCHEMA.fieldNames()) | {
            "claim_id": claim_id, "fill_date": date.fromisoformat(fill), "paid_date": date.fromisoformat(fill), "quantity": quantity,
            "arrival_ts": datetime.fromisoformat(arrival), "group_id": "g1", "ndc11": "00000000001", "days_supply": 30,
            "gross_drug_cost": 1.0, "plan_paid": 1.0, "claim_status": "paid"}
        return tuple(row.values())

    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def land(name, *rows):
        _land(spark.createDataFrame(list(rows), stream.CLAIM_SCHEMA), f"{landing}/{name}")

    def run():
        got = stream.stream_utilization(spark, f"{landing}/*", f"{out}/history", f"{out}/util", f"{out}/ckpt", max_files_per_batch=1)
        return {r.quarter: (r.claims, r.quantity) for r in got.collect()}

    land("a", claim("C1", "2024-01-05", "2024-01-06T00:00:00", 1.0), claim("C2", "2024-02-01", "2024-02-03T00:00:00", 7.0),
         claim("C2", "2024-02-01", "2024-02-02T00:00:00", 2.0))
    assert run() == {"2024-Q1": (2, 3.0)}
    land("b", claim("C1", "2024-05-05", "2024-05-06T00:00:00", 9.0), claim("C3", "2024-03-31", "2025-06-01T00:00:00", 4.0))
    assert run() == {"2024-Q1": (3, 7.0)}
    history = spark.read.parquet(f"{out}/history")
    assert sorted(r.claim_id for r in history.collect()) == ["C1", "C2", "C3"]


def test_a_micro_batch_reads_only_the_history_of_its_quarters(spark, tmp_path):
    """Made-up history: two quarters and a claim without a fill date, which belongs to no quarter."""
    history = str(tmp_path / "history")
    first, second, undated = ("C1", "2024-Q1"), ("C2", "2024-Q2"), ("C3", None)

    def claims(*rows):
        return spark.createDataFrame(list(rows), "claim_id string, fill_quarter string")

    stream.append_claims(claims(first, second, undated), 0, history)
    for new, want in ((claims(second, undated), ["C2"]), (claims(undated), []), (claims(), [])):
        got = stream.touched_history(new, history)
        assert [r.claim_id for r in got.collect()] == want
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "FileScan" not in plan or re.search(r"PartitionFilters: \[[^\]]*fill_quarter#\d+ (IN|=) ", plan)


def test_new_claims_are_written_once_and_a_large_quarter_in_several_files(spark, sf_small, tmp_path):
    elsewhere = Path(shared_dir(spark))
    before = set(elsewhere.rglob("*.parquet"))
    quarter = Tables(spark, sf_small).rx_claims.where("fill_date between '2024-01-01' and '2024-03-31'")
    _land(quarter, str(tmp_path / "landing/a"))
    with stream.configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}):
        stream.ingest_claims(spark, str(tmp_path / "landing/*"), str(tmp_path / "history"), str(tmp_path / "checkpoint"))
    assert set(elsewhere.rglob("*.parquet")) == before
    assert len(list((tmp_path / "history/fill_quarter=2024-Q1/batch=0").glob("*.parquet"))) > 1


def test_remembered_ids_have_few_parts_whatever_the_shuffle_setting(spark, sf_small, tmp_path):
    before = spark.conf.get(stream.PARTITIONS)
    spark.conf.set(stream.PARTITIONS, 60)
    try:
        _land(Tables(spark, sf_small).rx_claims.limit(200), str(tmp_path / "landing/a"))
        stream.ingest_claims(spark, str(tmp_path / "landing/*"), str(tmp_path / "history"), str(tmp_path / "checkpoint"))
        assert spark.conf.get(stream.PARTITIONS) == "60"
    finally:
        spark.conf.set(stream.PARTITIONS, before)
    parts = [p for p in (tmp_path / "checkpoint/state/0").iterdir() if p.name.isdigit()]
    assert 0 < len(parts) <= stream.STATE_PARTS * spark.sparkContext.defaultParallelism < 60


def test_a_micro_batch_saves_only_the_ids_that_it_changed(spark, sf_small, tmp_path):
    before = {name: spark.conf.get(name, None) for name in stream.STATE_STORE}
    rx = Tables(spark, sf_small).rx_claims
    for name in ("a", "b"):
        _land(rx.limit(200), str(tmp_path / f"landing/{name}"))
    stream.ingest_claims(spark, str(tmp_path / "landing/*"), str(tmp_path / "history"), str(tmp_path / "checkpoint"), max_files_per_batch=1)
    saved = {p.name for p in (tmp_path / "checkpoint/state/0/0").iterdir()}
    assert {"1.changelog", "2.changelog"} <= saved and not {"1.zip", "2.zip"} & saved
    assert before == {name: spark.conf.get(name, None) for name in stream.STATE_STORE}
