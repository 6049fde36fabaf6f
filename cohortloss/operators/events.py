"""Charge-off events: when loans default, how often and how severely.

A loan's default is its first row flagged as charged off; flags that persist
on later rows are not new events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloss.functions.bands import grade_of


def first_defaults(panel: DataFrame) -> DataFrame:
    """One row per defaulted loan: its band and month at the first flagged row."""
    m = "seasoning_month"
    return panel.filter(F.col("charge_off_flag") == 1).groupBy("loan_id").agg(
        F.min(m).alias(m), F.min_by("fico_band", m).alias("fico_band"))


def default_count_curve(panel: DataFrame) -> DataFrame:
    """Cumulative defaulted loans by month over the loans present at the band's first month."""
    m = "seasoning_month"
    new = first_defaults(panel).groupBy("fico_band", m).agg(F.count(F.lit(1)).alias("new_defaults"))
    months = panel.groupBy("fico_band", m).agg(F.count(F.lit(1)).alias("_loans"))  # a loan has one row per month
    first_month = Window.partitionBy("fico_band").orderBy(m).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = months.join(new, ["fico_band", m], "left").fillna(0, ["new_defaults"])
    out = joined.select(
        "fico_band", m, F.col("new_defaults").cast("bigint").alias("new_defaults"),
        F.sum("new_defaults").over(first_month).cast("bigint").alias("cum_defaults"),
        F.first("_loans").over(first_month).alias("base_loans"),
    )
    return out.withColumn("default_rate_cum",
                          F.when(F.col("base_loans") > 0, F.col("cum_defaults") / F.col("base_loans")))


def charge_off_timing(panel: DataFrame) -> DataFrame:
    """Defaults per band and month, with the band's mean default month on every row."""
    m = "seasoning_month"
    counts = first_defaults(panel).groupBy("fico_band", m).agg(F.count(F.lit(1)).alias("charge_off_count"))
    w = Window.partitionBy("fico_band")
    return counts.withColumn(
        "mean_charge_off_month",
        F.sum(F.col(m) * F.col("charge_off_count")).over(w) / F.sum("charge_off_count").over(w))


def mean_charge_off_month(panel: DataFrame) -> DataFrame:
    """Mean month of first default per band."""
    return first_defaults(panel).groupBy("fico_band").agg(
        F.avg("seasoning_month").alias("mean_charge_off_month"))


def _median(values: DataFrame, group: str, x: str) -> DataFrame:
    """Exact median of ``x`` per group without bringing a group's values together.

    Counts per whole-number bin show which bins hold the middle ranks; only the
    distinct values of those bins are then ranked.
    """
    cells = values.groupBy(group, F.floor(x).alias("_bin"), F.col(x).alias("_x")).agg(F.count(F.lit(1)).alias("_rows"))
    ahead = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = cells.groupBy(group, "_bin").agg(F.sum("_rows").alias("_in_bin")).select(
        F.col(group).alias("_group"), F.col("_bin").alias("_b"), "_in_bin",
        F.coalesce(F.sum("_in_bin").over(ahead), F.lit(0)).alias("_before"),
        F.sum("_in_bin").over(Window.partitionBy(group)).alias("_n"))
    low, high = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    middle = bins.filter((F.col("_before") < high) & (F.col("_before") + F.col("_in_bin") >= low))
    near = cells.join(F.broadcast(middle), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bin") == F.col("_b")))
    upto = Window.partitionBy(group, "_bin").orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("_before") + F.sum("_rows").over(upto)
    ranked = near.withColumns({"_low": low, "_high": high, "_end": end}).withColumn("_start", F.col("_end") - F.col("_rows"))
    at = {k: F.max(F.when((F.col("_start") < F.col(k)) & (F.col(k) <= F.col("_end")), F.col("_x"))) for k in ("_low", "_high")}
    return ranked.groupBy(F.col(group).alias("_group")).agg(((at["_low"] + at["_high"]) / 2).alias("median"))


def charge_off_severity(panel: DataFrame) -> DataFrame:
    """Count, mean, exact median, sample deviation, min and max of positive charge-offs per band."""
    amt = F.col("charge_off_amount")
    losses = panel.filter(amt > 0)
    moments = losses.groupBy("fico_band").agg(
        F.count(F.lit(1)).alias("n"), F.avg(amt).alias("mean"), F.stddev_samp(amt).alias("stddev"),
        F.min(amt).alias("min"), F.max(amt).alias("max"))
    medians = _median(losses, "fico_band", "charge_off_amount")
    return moments.join(medians, F.col("fico_band").eqNullSafe(F.col("_group"))).select(
        "fico_band", "n", "mean", "median", "stddev", "min", "max")


def band_report(panel: DataFrame, triangle: DataFrame) -> DataFrame:
    """One line per band: grade, loans, defaults, lifetime loss rate, peak rate, mean default month."""
    m = "seasoning_month"
    per_loan = panel.groupBy("fico_band", "loan_id").agg(
        F.min_by("loan_amount", m).alias("principal"),
        F.max(F.when(F.col("charge_off_flag") == 1, 1).otherwise(0)).alias("defaulted"),
        F.sum("charge_off_amount").alias("charge_off"))
    bands = per_loan.groupBy("fico_band").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("defaulted").cast("bigint").alias("charged_off_loans"),
        F.sum("principal").alias("total_principal"),
        F.sum("charge_off").alias("total_charge_off"))
    peak = triangle.groupBy("fico_band").agg(F.max("charge_off_rate").alias("peak_rate"))
    timing = mean_charge_off_month(panel)
    out = bands.join(peak, "fico_band", "left").join(timing, "fico_band", "left")
    return out.select(
        "fico_band", grade_of(F.col("fico_band")).alias("risk_grade"), "loan_count",
        "charged_off_loans", "total_principal", "total_charge_off",
        F.when(F.col("total_principal") > 0, F.col("total_charge_off") / F.col("total_principal"))
        .alias("lifetime_loss_rate"),
        "peak_rate", "mean_charge_off_month")
