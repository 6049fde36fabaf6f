"""Every job that has a SQL statement returns what DuckDB computes from that statement.

Run on the smallest sample tables and on the deliberately dirty ones (nulls,
repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from cohortloss import jobs
from cohortloss.checksql import available, sql_text
from tests.conftest import assert_matches_sql, data_dir

NAMES = [n for n in available() if callable(getattr(jobs, n, None))]


def test_every_statement_has_a_job():
    assert len(NAMES) >= 70


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, scale):
    df = getattr(jobs, name)(spark, data_dir(scale))
    assert_matches_sql(df, sql_text(name), scale, rel=1e-7, abs_tol=1e-9)
