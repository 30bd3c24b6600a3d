"""Feeds with line breaks inside values, and the analysts' case table."""

from __future__ import annotations

from datetime import datetime
from rebatescope.sources.feeds import ReferenceFeed, load_reference_feeds
from rebatescope.sources.tables import SCHEMAS


def test_feed_values_survive_and_bad_lines_keep_their_text(spark, tmp_path):
    """A made-up review feed."""
    good = '7|00000000012|"C|1"|2024-Q1|"line one\nline ""two"""|""|1.5||WON|2024-01-02 03:04:05.000006\n'
    bad = '8|00000000012|C1|2024-Q1|a1|VALID|much|0|WON|2024-01-02 03:04:05.000006\n'
    (tmp_path / "feed.csv").write_text("|".join(SCHEMAS["case_outcomes"].fieldNames()) + "\n" + good + good + bad + "9|short\n", encoding="utf-8")
    out = str(tmp_path / "out")
    report = load_reference_feeds(spark, {"review": ReferenceFeed(str(tmp_path / "feed.csv"), "case_outcomes", "disputed_amount")}, out)
    assert [tuple(r) for r in report.collect()] == [("review", 4, 2, 1, 1, 1, 1.5)]
    stored = spark.read.parquet(f"{out}/case_outcomes.parquet").collect()
    assert [tuple(r) for r in stored] == [(7, "00000000012", "C|1", "2024-Q1", 'line one\nline "two"', "", 1.5, None, "WON", datetime(2024, 1, 2, 3, 4, 5, 6))]
    assert sorted(r.raw_line for r in spark.read.parquet(f"{out}/quarantine/review").collect()) == [bad.strip(), "9|short"]
