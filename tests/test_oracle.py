"""Every job with an exact statement agrees with DuckDB, on the plain and the odd data folders."""

from __future__ import annotations

import os

import pytest

from meterflow.plans import jobs
from meterflow.plans.statements import statements
from oracle import compare, duckdb_rows, spark_rows

NAMES = sorted(statements())
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    result = spark_rows(getattr(jobs, f"run_{name}")(spark, data_dir))
    problems = compare(result, duckdb_rows(data_dir, statements()[name]))
    assert not problems, "\n".join(problems)
