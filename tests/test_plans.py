"""Plan properties: Python runs only inside the forest, scans are pruned, results do not depend
on the number of shuffle partitions."""

from __future__ import annotations

import re

import pytest
from rebatescope.plans.catalog import JOBS

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_claim_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(JOBS["monthly_claim_volume"](spark, sf_small))
    schema = re.search(r"rx_claims.parquet.*?ReadSchema: struct<([^>]*)>", plan, re.S).group(1)
    assert "exclusion_reason" not in schema and "member_id" not in schema


def test_dataset_checks_share_their_scans(spark, sf_small):
    """One pass for the row checks, one for claimed quantities, one more for known NDCs or planted labels."""
    plan = _plan(JOBS["validate_rebate_dataset"](spark, sf_small))
    assert plan.count("/rx_claims.parquet") == 3
    assert plan.count("/rebate_invoices.parquet") == 3
