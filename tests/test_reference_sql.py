"""Every job with reference SQL returns the same rows and columns as DuckDB,
on the regular tables and on the odd copy (nulls, repeats, repeated keys)."""

from __future__ import annotations

import os

import pytest
from compare import diff_rows, duckdb_rows

from estatelens.plans import jobs
from estatelens.plans.duckdb_sql import reference_sql

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, data_dir)
    columns, expected = duckdb_rows(data_dir, reference_sql()[name])
    assert df.columns == columns
    problems = diff_rows([tuple(r) for r in df.collect()], expected)
    assert not problems, problems
