"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import os

import pytest

from connscrub.plans import exports, jobs
from connscrub.plans.sql import available, reference_sql
from tests.compare import diff, duck_rows, row_multiset
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    tables = {t: os.path.join(folder, f"{t}.parquet") for t in ("conn_records", "conn_partial")}
    job = getattr(jobs, name, None) or getattr(exports, name)
    result = job(spark, folder)
    cols, expected = duck_rows(reference_sql(name), tables)
    assert list(result.columns) == list(cols)
    got = result.collect()
    assert row_multiset(got) == row_multiset(expected), diff(got, expected)
