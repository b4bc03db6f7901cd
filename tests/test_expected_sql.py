"""Every job whose result SQL can state: Spark rows equal DuckDB rows, as multisets."""

from __future__ import annotations

import pytest
from compare import diff

from spectraframe import jobs
from spectraframe.expected_sql import all_sql

SQL = all_sql()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_root, tables, name):
    folder = f"{data_root}/{tables}"
    result = getattr(jobs, name)(spark, folder)
    problem = diff(result, folder, SQL[name])
    assert problem is None, problem
