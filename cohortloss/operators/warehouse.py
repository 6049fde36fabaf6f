"""Warehouse-form reports computed straight from raw tape rows.

These read the tape as stored (repeated rows included), drop only unusable
ids, band every row by its score (a null score counts as ``<600``) and guard
ratios to 0 instead of null.  They match what a SQL warehouse report over the
same base table returns, so the two can be reconciled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloss.functions.bands import band_of
from cohortloss.sources.panel import bad_id, nan_to_null


def base_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with usable ids, NaN amounts as null and a score band on every row."""
    df = nan_to_null(raw.filter(~bad_id(F.col("loan_id"))))
    return df.withColumn("fico_band", band_of(F.col("fico_score"), null_band="<600"))


def _zero_guard(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def _running_triangle(cells: DataFrame) -> DataFrame:
    w = (Window.partitionBy("vintage_date", "fico_band").orderBy("seasoning_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (cells.withColumn("cumulative_charge_off", F.sum("total_charge_off").over(w))
            .withColumn("initial_principal", F.first("total_principal").over(w))
            .withColumn("cgco", _zero_guard(F.col("cumulative_charge_off"), F.col("initial_principal"))))


def vintage_triangle_sql(raw: DataFrame) -> DataFrame:
    """Triangle with distinct loan counts, initial principal and zero-guarded ratios."""
    cells = base_rows(raw).groupBy("vintage_date", "fico_band", "seasoning_month").agg(
        F.count_distinct("loan_id").alias("loan_count"),
        F.sum("loan_amount").alias("total_principal"),
        F.coalesce(F.sum("outstanding_balance"), F.lit(0.0)).alias("total_balance"),
        F.sum("charge_off_amount").alias("total_charge_off"))
    cells = cells.withColumn("charge_off_rate", _zero_guard(F.col("total_charge_off"), F.col("total_balance")))
    return _running_triangle(cells).select(
        "vintage_date", "fico_band", "seasoning_month", "loan_count", "total_principal",
        "total_balance", "total_charge_off", "charge_off_rate", "cumulative_charge_off",
        "initial_principal", "cgco")


def recent_triangle(raw: DataFrame, as_of: str = "2024-12-01", years: int = 5) -> DataFrame:
    """Warehouse triangle of vintages on or after ``as_of`` minus ``years``.

    The vintage bound is a literal by the time it reaches the scan, so Parquet
    row groups of older vintages are skipped.
    """
    cutoff = F.add_months(F.lit(as_of).cast("date"), -12 * years)
    cells = base_rows(raw.filter(F.col("vintage_date") >= cutoff)).groupBy(
        "vintage_date", "fico_band", "seasoning_month").agg(
        F.sum("loan_amount").alias("total_principal"),
        F.sum("charge_off_amount").alias("total_charge_off"))
    return _running_triangle(cells).select(
        "vintage_date", "fico_band", "seasoning_month", "total_principal", "total_charge_off",
        "cumulative_charge_off", "initial_principal", "cgco")


def band_mix_exposure(raw: DataFrame) -> DataFrame:
    """Band mix with exposure summed over every loan-month row and distinct loans."""
    # One pass over the tape: loans per vintage and band, then per vintage, each counted without a distinct count.
    loans = base_rows(raw).groupBy("vintage_date", "loan_id", "fico_band").agg(F.sum("loan_amount").alias("exposure"))
    first = F.row_number().over(Window.partitionBy("vintage_date", "loan_id").orderBy("fico_band")) == 1
    cells = loans.withColumn("_first", first & F.col("loan_id").isNotNull()).groupBy("vintage_date", "fico_band").agg(
        F.count("loan_id").alias("loan_count"), F.sum("exposure").alias("total_exposure"), F.count_if("_first").alias("_loans"))
    whole = Window.partitionBy("vintage_date")
    out = cells.withColumns({"vintage_exposure": F.sum("total_exposure").over(whole), "vintage_loans": F.sum("_loans").over(whole)})
    return out.select(
        "vintage_date", "fico_band", "loan_count", "total_exposure", "vintage_exposure", "vintage_loans",
        _zero_guard(F.col("total_exposure"), F.col("vintage_exposure")).alias("amount_pct"),
        _zero_guard(F.col("loan_count"), F.col("vintage_loans")).alias("count_pct"))


def approx_distinct_loans(raw: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct non-null loan ids per vintage (HyperLogLog++, ids as stored)."""
    return raw.groupBy("vintage_date").agg(F.approx_count_distinct("loan_id", rsd).alias("loans"))
