"""The vintage triangle and the reports read from it.

The triangle has one row per origination month (vintage), score band and
month on book.  It is the hub of the library: the panel is reduced to it with
one partial-then-final aggregation, and every later window runs over its few
thousand rows per band instead of over loan rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloss.functions.bands import grade_of

COHORT = ["vintage_date", "fico_band"]


def _running(keys: list[str]) -> Window:
    return (Window.partitionBy(*keys).orderBy("seasoning_month")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def _ratio(num: Column, den: Column) -> Column:
    """num / den, null unless den > 0."""
    return F.when(den > 0, num / den)


def vintage_triangle(panel: DataFrame) -> DataFrame:
    """Sums, monthly rate and CGCO per vintage, band and month on book.

    CGCO is the running charge-off total over the principal of the cohort's
    earliest month present; the monthly rate divides charge-offs by the same
    month's balance.  Both are null rather than infinite when the denominator
    is not positive.
    """
    cells = panel.groupBy(*COHORT, "seasoning_month").agg(
        F.min("report_date").alias("report_date"),
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("loan_amount").alias("total_principal"),
        F.coalesce(F.sum("outstanding_balance"), F.lit(0.0)).alias("total_balance"),
        F.coalesce(F.sum("charge_off_amount"), F.lit(0.0)).alias("total_charge_off"),
    )
    return triangle_from_cells(cells)


def triangle_from_cells(cells: DataFrame) -> DataFrame:
    """The triangle from its cell sums.

    ``cells`` has one row per vintage, band and month with ``report_date``,
    ``loan_count``, ``total_principal``, ``total_balance`` and
    ``total_charge_off``; running totals and ratios are added per cohort.
    """
    w = _running(COHORT)
    out = (cells
           .withColumn("cumulative_charge_off", F.sum("total_charge_off").over(w))
           .withColumn("_initial", F.first("total_principal").over(w)))
    return out.select(
        "vintage_date", "fico_band", F.col("seasoning_month").cast("int").alias("seasoning_month"),
        "report_date",
        grade_of(F.col("fico_band")).alias("risk_grade"),
        "loan_count", "total_principal", "total_balance", "total_charge_off",
        _ratio(F.col("total_charge_off"), F.col("total_balance")).alias("charge_off_rate"),
        "cumulative_charge_off",
        _ratio(F.col("cumulative_charge_off"), F.col("_initial")).alias("cgco"),
        (F.col("total_principal") / F.col("loan_count")).alias("avg_loan_size"),
    )


def aggregate_triangle(triangle: DataFrame) -> DataFrame:
    """Roll the triangle up across bands; ratios become dollar-weighted."""
    cells = triangle.groupBy("vintage_date", "seasoning_month").agg(
        F.sum("loan_count").alias("loan_count"),
        F.sum("total_principal").alias("total_principal"),
        F.sum("total_balance").alias("total_balance"),
        F.sum("total_charge_off").alias("total_charge_off"),
    )
    w = _running(["vintage_date"])
    out = (cells
           .withColumn("cumulative_charge_off", F.sum("total_charge_off").over(w))
           .withColumn("_initial", F.first("total_principal").over(w)))
    return out.select(
        "vintage_date", "seasoning_month", "loan_count", "total_principal", "total_balance",
        "total_charge_off",
        _ratio(F.col("total_charge_off"), F.col("total_balance")).alias("charge_off_rate"),
        "cumulative_charge_off",
        _ratio(F.col("cumulative_charge_off"), F.col("_initial")).alias("cgco"),
    )


def latest_cgco(triangle: DataFrame) -> DataFrame:
    """CGCO of each cohort at its latest month on book (the value may be null)."""
    return triangle.groupBy(*COHORT).agg(
        F.max("seasoning_month").alias("last_month"),
        F.max_by("cgco", "seasoning_month").alias("cgco"),
    )


def incremental_loss(triangle: DataFrame) -> DataFrame:
    """Each month's charge-offs over the cohort's initial principal (the CGCO step)."""
    w = _running(COHORT)
    return triangle.select(
        *COHORT, "seasoning_month",
        _ratio(F.col("total_charge_off"), F.first("total_principal").over(w)).alias("incremental_loss"),
    )


def rate_matrix(aggregate: DataFrame) -> DataFrame:
    """Long-form vintage x month grid of the dollar-weighted monthly rate."""
    return aggregate.select("vintage_date", "seasoning_month", F.col("charge_off_rate").alias("rate"))


def cgco_matrix(triangle: DataFrame, interval: int = 6, max_month: int = 96) -> DataFrame:
    """Vintage x every ``interval``-th month grid of CGCO averaged across bands without weights."""
    m = F.col("seasoning_month")
    cells = triangle.filter((m >= interval) & (m <= max_month) & (m % interval == 0))
    return cells.groupBy("vintage_date", "seasoning_month").agg(
        F.count("cgco").alias("band_count"),
        F.avg("cgco").alias("mean_cgco"),
    )


def latest_vintage_curves(triangle: DataFrame, since: str = "2020-01-01") -> DataFrame:
    """The CGCO curve of each band's newest vintage on or after ``since``."""
    recent = triangle.filter(F.col("vintage_date") >= F.lit(since).cast("date"))
    newest = recent.groupBy("fico_band").agg(F.max("vintage_date").alias("vintage_date"))
    return recent.join(newest, ["fico_band", "vintage_date"], "left_semi").select(
        "fico_band", "vintage_date", "seasoning_month", "cgco")


def check_cgco_bounds(triangle: DataFrame) -> DataFrame:
    """Counts of triangle rows, null CGCO and CGCO outside 0..1."""
    cg = F.col("cgco")
    return triangle.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(cg.isNull()).alias("null_cgco"),
        F.count_if(cg < 0).alias("below_zero"),
        F.count_if(cg > 1).alias("above_one"),
    )


def average_seasoning_curve(triangle: DataFrame, aggregate: DataFrame) -> DataFrame:
    """Plain mean of the monthly rate across vintages per band and month, plus 'aggregate'."""
    by_band = triangle.groupBy("fico_band", "seasoning_month").agg(
        F.count("charge_off_rate").alias("vintage_count"),
        F.avg("charge_off_rate").alias("mean_rate"))
    overall = aggregate.groupBy("seasoning_month").agg(
        F.count("charge_off_rate").alias("vintage_count"),
        F.avg("charge_off_rate").alias("mean_rate")).withColumn("fico_band", F.lit("aggregate"))
    return by_band.unionByName(overall).select("fico_band", "seasoning_month", "vintage_count", "mean_rate")


def cgco_distribution(latest: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of cohort CGCO per band.

    Quartiles interpolate linearly between order statistics.  The values are
    one per cohort, so each band's group is bounded by the number of vintages.
    """
    vals = latest.filter(F.col("cgco").isNotNull())
    q = F.percentile(F.col("cgco"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return vals.groupBy("fico_band").agg(
        F.count("cgco").alias("n"), F.avg("cgco").alias("mean"),
        F.stddev_samp("cgco").alias("stddev"), F.min("cgco").alias("min"),
        q.alias("_q"), F.max("cgco").alias("max"),
    ).select("fico_band", "n", "mean", "stddev", "min",
             F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max")


QUANTILE_LEVELS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_cgco_quantiles(triangle: DataFrame, levels: list[float] = QUANTILE_LEVELS,
                          accuracy: int = 1000) -> DataFrame:
    """Approximate CGCO percentiles per band over all triangle cells.

    ``percentile_approx`` keeps a bounded sketch per group, so this stays cheap
    however many cohorts and months a band has; the rank error is at most
    n / ``accuracy``.
    """
    vals = triangle.filter(F.col("cgco").isNotNull())
    ps = F.array(*[F.lit(p) for p in levels])
    agg = vals.groupBy("fico_band").agg(F.percentile_approx("cgco", ps, accuracy).alias("_v"))
    return agg.select(
        "fico_band",
        F.posexplode(F.col("_v")).alias("_i", "cgco"),
    ).select("fico_band", ps[F.col("_i")].alias("p"), "cgco")
