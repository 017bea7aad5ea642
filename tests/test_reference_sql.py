"""Every job that has a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from entityflow import jobs
from entityflow.operators.sql import reference_sql, reference_sql_names
from tests.compare import diff, duckdb_rows, spark_rows

FOLDERS = ("sf0.001", "odd", "sf0.01")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, data_root, name, folder):
    path = f"{data_root}/{folder}"
    got = spark_rows(getattr(jobs, name)(spark, path))
    want = duckdb_rows(reference_sql(name), path)
    assert got == want, diff(got, want)
