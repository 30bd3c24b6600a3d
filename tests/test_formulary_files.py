"""Merging full formulary files, on rows made up for the test."""

from __future__ import annotations

from datetime import date

import pytest

from rebatescope.sources.formulary_files import formulary_history, merge_formulary_file, merge_report

FILE = "client_id string, ndc11 string, tier int, preferred_flag boolean, pa_required boolean, st_required boolean, ql_required boolean"


def test_files_become_one_history(spark, tmp_path):
    history, same = str(tmp_path / "history"), (True, None, False, False)
    files = {date(2024, 1, 1): [("c", "a", 0, *same), ("c", "b", 1, *same)], date(2024, 2, 1): [("c", "a", 0, *same), ("c", "b", 2, *same), ("d", "a", 1, *same)],
             date(2024, 3, 1): [("c", "b", 2, *same)], date(2024, 4, 1): [("c", "a", 0, *same), ("c", "b", 2, *same)]}
    for day, rows in files.items():
        merge_formulary_file(history, spark.createDataFrame(rows, FILE), day)
        merge_formulary_file(history, spark.createDataFrame(rows[:1], FILE), day)  # a file that comes twice changes nothing
    got = sorted(tuple(map(str, (r.client_id, r.ndc11, r.valid_from, r.valid_to, r.tier, r.change))) for r in formulary_history(spark, history).collect())
    assert got == [("c", "a", "2024-01-01", "2024-02-29", "0", "ADDED"), ("c", "a", "2024-04-01", "None", "0", "ADDED"),
                   ("c", "b", "2024-01-01", "2024-01-31", "1", "ADDED"), ("c", "b", "2024-02-01", "None", "2", "CHANGED"),
                   ("d", "a", "2024-02-01", "2024-02-29", "1", "ADDED")]
    for day, rows in files.items():
        then = formulary_history(spark, history).where(f"valid_from <= '{day}' and coalesce(valid_to >= '{day}', true)")
        assert sorted((r.client_id, r.ndc11, r.tier) for r in then.collect()) == sorted(r[:3] for r in rows)
    assert [tuple(r)[1:] for r in merge_report(spark, history).orderBy("file_date").collect()] == [
        (2, 2, 0, 0), (3, 1, 1, 0), (1, 0, 0, 2), (2, 1, 0, 0)]
    with pytest.raises(ValueError):
        merge_formulary_file(history, spark.createDataFrame([], FILE), date(2024, 3, 15))
