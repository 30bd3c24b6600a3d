"""Member tokens, extracts and the domain-table writer."""

from __future__ import annotations

from rebatescope.operators.members import reference_token, tokenize_members
from rebatescope.plans import io
from rebatescope.sources.tables import Tables


def test_tokens_are_keyed_hashes(spark, sf_small):
    secret = "made-up-test-secret"  # made up for the test
    claims, lookup = tokenize_members(Tables(spark, sf_small).rx_claims, secret)
    rows = lookup.collect()
    assert len({r.member_token for r in rows}) == len(rows)
    for r in rows[:20]:
        assert r.member_token == reference_token(secret, r.member_id)
    assert claims.count() == Tables(spark, sf_small).rx_claims.count()


def test_contract_extract_round_trips(spark, odd_dir, tmp_path):
    t = Tables(spark, odd_dir)
    back = io.export_contract_extract(spark, odd_dir, out_dir=str(tmp_path / "extract"))
    got = {r.contract_id: r for r in back.collect()}
    for c in t.rebate_contracts.collect():
        row = got[str(c.contract_id)]
        assert (row.channel_exclusions or "") == "|".join(c.channel_exclusions or [])
        assert (row.brand_family or "") == (c.brand_family or "")
        if c.rebate_rate is not None:
            assert float(row.rebate_rate) == c.rebate_rate and "E" not in row.rebate_rate


def test_domain_tables_manifest_counts_rows(spark, sf_small, tmp_path):
    m = {r.table_name: r for r in io.write_domain_tables(spark, sf_small, out_dir=str(tmp_path / "out")).collect()}
    t = Tables(spark, sf_small)
    assert m["rx_claims"].row_count == t.rx_claims.count()
    assert m["rebate_invoices"].row_count == t.rebate_invoices.count()
    assert m["drugs"].labelled_impact is None and m["anomaly_labels"].labelled_impact is not None


def test_written_tables_read_back_as_a_table_set(spark, odd_dir, tmp_path):
    out = str(tmp_path / "tables")
    io.write_domain_tables(spark, odd_dir, out_dir=out)
    src, back = Tables(spark, odd_dir), Tables(spark, out)
    for name in ["rx_claims", "rebate_invoices", "anomaly_labels", "rebate_contracts"]:
        a, b = getattr(src, name), getattr(back, name)
        assert b.columns == a.columns
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
