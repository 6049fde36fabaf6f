"""Reading tapes from CSV, SQL and the catalog, and exporting results."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortloss.sources.loan_book import resolve_book
from cohortloss.sources.panel import PANEL_COLUMNS, clean_panel
from cohortloss.sources.readers import (coerce_types, drop_incomplete_rows, export_table, read_panel,
                                        read_loan_book, read_sql_source, select_columns)
from cohortloss.sources.tables import read_table
from tests.conftest import assert_rows_match, data_dir


def test_csv_round_trip_gives_the_same_clean_panel(spark):
    raw = read_table(spark, data_dir("odd"), "loan_months")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "tape")
    export_table(raw, path, "csv")
    back = read_panel(spark, path, "csv")
    assert dict(back.dtypes)["received_at"] == "timestamp_ntz"
    want = clean_panel(raw)
    assert_rows_match(clean_panel(back), [tuple(r) for r in want.collect()], want.columns)


def test_loan_book_from_csv_equals_parquet(spark):
    source = os.path.join(data_dir("odd"), "loan_book.parquet")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "book")
    want = resolve_book(read_loan_book(spark, source))
    export_table(spark.read.parquet(source), path, "csv")
    assert_rows_match(resolve_book(read_loan_book(spark, path, "csv")), [tuple(r) for r in want.collect()], want.columns)
    with pytest.raises(ValueError, match="missing required columns: vintage_date"):
        read_loan_book(spark, os.path.join(data_dir("sf0.001"), "recoveries.parquet"))


def test_unparsable_values_name_their_column(spark):
    # Made-up tape rows: one score and one date are not valid text for their types.
    rows = [("L1", "2020-01-01", "0", "700", "1000.0"), ("L2", "2020-13-45", "1", "abc", "500.0"),
            ("L3", "", "2", "", "250.0")]
    df = spark.createDataFrame(rows, "loan_id string, vintage_date string, seasoning_month string, "
                                     "FICO_SCORE string, loan_amount string")
    with pytest.raises(ValueError, match=r"fico_score \(1 values\).*vintage_date \(1 values\)"):
        coerce_types(df, {"vintage_date": "date", "seasoning_month": "int", "fico_score": "int",
                          "loan_amount": "double"})
    lenient = coerce_types(df, {"vintage_date": "date", "fico_score": "int"}, strict=False)
    got = {r.loan_id: (r.vintage_date, r.fico_score) for r in lenient.collect()}
    assert got["L2"] == (None, None) and got["L3"] == (None, None) and got["L1"][1] == 700
    assert drop_incomplete_rows(coerce_types(df, {"vintage_date": "date", "seasoning_month": "int", "fico_score": "int",
                                                  "loan_amount": "double"}, strict=False)).count() == 1


def test_sql_and_catalog_sources(spark):
    raw = read_table(spark, data_dir("sf0.001"), "loan_months")
    raw.createOrReplaceTempView("tapes_for_test")
    assert read_sql_source(spark, "tapes_for_test").count() == raw.count()
    recent = read_sql_source(spark, "SELECT * FROM tapes_for_test WHERE vintage_date >= :start",
                             {"start": "2020-01-01"})
    assert recent.count() == raw.filter(F.col("vintage_date") >= "2020-01-01").count()


def test_select_columns_and_export_checks(spark):
    df = spark.createDataFrame([("L1", 1)], "LOAN_ID string, Seasoning_Month int")
    assert select_columns(df, ["loan_id", "seasoning_month"]).columns == ["loan_id", "seasoning_month"]
    with pytest.raises(ValueError, match="unknown columns: term"):
        select_columns(df, ["term"])
    with pytest.raises(ValueError, match="unknown export format"):
        export_table(df, os.path.join(tempfile.mkdtemp(prefix="x-"), "out"), "xlsx")
    with pytest.raises(ValueError, match="unknown panel format"):
        read_panel(spark, "unused", "json")
    assert set(PANEL_COLUMNS) <= {c for c in read_panel(spark, os.path.join(data_dir("sf0.001"), "loan_months.parquet")).columns}
