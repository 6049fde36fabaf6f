"""The one-row-per-loan table (loan book) as delivered by a second system.

Column names arrive in upper case; they are normalised to lower case.  A loan
id sent more than once is resolved to one row: exact repeats count once and,
of differing rows, the one with the latest ``max_report_date`` wins.  Rows
without positive principal are quarantined.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloss.sources.tables import require_columns

REQUIRED_COLUMNS = ["loan_id", "vintage_date", "loan_amount", "max_report_date"]

BOOK_COLUMNS = [
    "loan_id", "vintage_date", "loan_amount", "max_report_date", "charge_off_date",
    "charge_off_amount", "fico_score", "term", "dti", "product",
]


def normalise_names(raw: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return raw.toDF(*[c.lower() for c in raw.columns])


def _with_optional(df: DataFrame) -> DataFrame:
    optional = {"charge_off_date": "date", "charge_off_amount": "double", "fico_score": "int",
                "term": "int", "dti": "double", "product": "string"}
    missing = {c: F.lit(None).cast(t) for c, t in optional.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def split_book(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with positive principal, quarantined rows with ``reject_reason``)."""
    df = normalise_names(raw)
    require_columns(df, REQUIRED_COLUMNS, "loan book")
    df = _with_optional(df)
    amt = F.col("loan_amount")
    good = amt.isNotNull() & ~F.isnan(amt) & (amt > 0)
    return (df.filter(good).select(*BOOK_COLUMNS),
            df.filter(~good).withColumn("reject_reason", F.lit("principal_not_positive")))


def resolve_book(raw: DataFrame) -> DataFrame:
    """One row per loan id: the latest ``max_report_date`` wins, ties broken by value."""
    accepted, _ = split_book(raw)
    order = [F.col("max_report_date").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in BOOK_COLUMNS if c not in ("loan_id", "max_report_date")]
    w = Window.partitionBy("loan_id").orderBy(*order)
    return accepted.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def repeated_ids(raw: DataFrame) -> DataFrame:
    """Loan ids sent more than once, with how many rows each has."""
    return normalise_names(raw).groupBy("loan_id").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")


def ingest_loan_book(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Validate and resolve a loan book; write it with its quarantine and repeated-id report.

    Folders under ``out_dir`` are replaced as a whole, so reruns are idempotent.
    """
    _, rejected = split_book(raw)
    resolve_book(raw).write.mode("overwrite").parquet(os.path.join(out_dir, "loans"))
    rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    repeated_ids(raw).write.mode("overwrite").parquet(os.path.join(out_dir, "repeated_ids"))
    return spark.read.parquet(os.path.join(out_dir, "loans")).select(*BOOK_COLUMNS)
