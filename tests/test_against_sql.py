"""Every job that has a plain-SQL statement returns exactly what the SQL returns."""

from __future__ import annotations


import pytest

from rebatescope import plans
from rebatescope.plans.catalog import JOBS
from conftest import assert_same_rows

NAMES = plans.reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    job = JOBS[name]
    assert_same_rows(job(spark, tables_dir), tables_dir, plans.reference_sql(name))
