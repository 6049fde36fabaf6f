"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "loan_months", "panel_updates", "loan_book", "loss_curves", "vintage_profiles", "delinquencies", "recoveries",
    "origination_plan", "band_mixes", "stress_factors", "curve_library",
]


def data_dir(scale: str) -> str:
    """Folder of one scale ('sf0.001', 'sf0.01', 'sf0.1' or 'odd')."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cohortloss-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cohortloss-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    yield session
    session.stop()


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    d = data_dir(scale)
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_rows_match(got_df, expected_rows: list[tuple], expected_cols: list[str],
                      rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Compare a Spark result with expected rows as a multiset, with float tolerance."""
    assert [c.lower() for c in got_df.columns] == [c.lower() for c in expected_cols], (
        got_df.columns, expected_cols)
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_sort_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_sort_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert all(_close(x, y, rel, abs_tol) for x, y in zip(g, e)), f"{g} != {e}"


def assert_matches_sql(spark_df, sql: str, scale: str, **tol) -> None:
    con = duck(scale)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert_rows_match(spark_df, res.fetchall(), cols, **tol)
