"""End-to-end runs.

Each run writes its intermediate tables once to a run folder under the
cluster's shared folder and reads them back, so later stages start from a
short lineage and a lost executor costs at most the stage in flight.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloss.functions.bands import label_of
from cohortloss.functions.curves import curve_value
from cohortloss.operators import curves, fit, forecast, loans, patterns, prepare, scenarios, warehouse
from cohortloss.operators import triangle as tri
from cohortloss.sources import panel as panel_source


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fits_to_library(fits: DataFrame) -> DataFrame:
    """Seasoning fits in curve-library form (segment, model, target, parameters, statistics, status)."""
    seg = "fico_band" if "fico_band" in fits.columns else "segment"
    status = F.when(F.col("status") == "ok", F.lit("ok")).otherwise(F.lit("failed"))
    return fits.select(F.col(seg).alias("segment"), "model", "target", "alpha", "beta", "gamma",
                       "r_squared", "rmse", F.col("n_points").cast("int").alias("n_points"), status.alias("status"))


def fitted_library(curve: DataFrame) -> DataFrame:
    """Curve library fitted from an average seasoning curve: band families plus the aggregate Weibull."""
    bands = fits_to_library(fit.fit_seasoning_curves(curve))
    agg = fit.fit_aggregate_curve(curve).select(
        "segment", F.lit("weibull").alias("model"), F.lit("monthly_rate").alias("target"), "alpha", "beta",
        "gamma", "r_squared", "rmse", "n_points",
        F.when(F.col("alpha").isNotNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"))
    return bands.unionByName(agg)


def metric_summary(metrics: DataFrame) -> DataFrame:
    """Scenario metrics as (scenario, metric, value, date) rows; a metric is either a number or a date."""
    numbers, dates = ["total_loss", "peak_rate", "mean_rate"], ["peak_rate_date", "half_loss_date"]
    values = metrics.select("scenario", *[F.col(c).cast("double") for c in numbers]).unpivot("scenario", numbers, "metric", "value")
    days = metrics.select("scenario", *dates).unpivot("scenario", dates, "metric", "date")
    return values.unionByName(days, allowMissingColumns=True)


def export_report(spark: SparkSession, out_dir: str, forecast_df: DataFrame, metrics: DataFrame,
                  stressed: DataFrame, triangle: DataFrame, mix: DataFrame) -> DataFrame:
    """Write the report folder and return an index of its parts with row counts.  The band mix also names each risk grade."""
    parts = {
        "forecast": forecast_df, "metrics": metric_summary(metrics), "triangle": triangle,
        "band_mix": mix.withColumn("risk_label", label_of(F.col("risk_grade"))),
    }
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    stressed.write.mode("overwrite").partitionBy("scenario").parquet(os.path.join(out_dir, "scenarios"))
    index = None
    for name in [*parts, "scenarios"]:
        part = spark.read.parquet(os.path.join(out_dir, name)).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("part"), F.lit(os.path.join(out_dir, name)).alias("path"), "rows")
        index = part if index is None else index.unionByName(part)
    return index


def portfolio_forecast_run(spark: SparkSession, raw: DataFrame, plan: DataFrame, factors: DataFrame,
                           run_dir: str, end_date: str = "2029-12-01") -> DataFrame:
    """Clean panel -> triangle -> fitted curves -> patterns -> adjusted portfolio forecast
    -> stress scenarios -> metrics -> report folder.  Returns the scenario metrics."""
    clean = panel_source.ingest_panel(spark, raw, os.path.join(run_dir, "ingest"))
    triangle = _stored(spark, tri.vintage_triangle(clean), os.path.join(run_dir, "triangle"))
    curve = tri.average_seasoning_curve(triangle, tri.aggregate_triangle(triangle))
    library = _stored(spark, fitted_library(curve), os.path.join(run_dir, "curves"))
    chosen = curves.best_curve(library, curves.band_dimension(spark))
    adjust = forecast.quality_adjustment(plan, patterns.monthly_seasonality(triangle),
                                         patterns.yearly_trend(triangle))
    adjusted_plan = plan.join(adjust.select("vintage_date", "fico_band", "adjustment"),
                              ["vintage_date", "fico_band"], "left")
    portfolio = _stored(spark, forecast.forecast_portfolio(adjusted_plan, chosen, end_date, adjustment="adjustment"),
                        os.path.join(run_dir, "portfolio"))
    stressed = scenarios.stress_scenarios(portfolio, factors)
    metrics = _stored(spark, scenarios.forecast_metrics(stressed), os.path.join(run_dir, "metrics"))
    export_report(spark, os.path.join(run_dir, "report"), portfolio, metrics, stressed, triangle,
                  loans.band_mix(clean))
    return metrics


def warehouse_vintage_reports(spark: SparkSession, raw: DataFrame, run_dir: str,
                              as_of: str = "2024-12-01") -> DataFrame:
    """The five warehouse reports from one stored base table; returns an index of them."""
    base = _stored(spark, warehouse.base_rows(raw), os.path.join(run_dir, "base"))
    reports = {
        "vintage_triangle": warehouse.vintage_triangle_sql(base),
        "recent_triangle": warehouse.recent_triangle(base, as_of, 5),
        "loan_summary": loans.loan_summary(base),
        "mature_cut": loans.cgco_through_month(base, 72),
        "band_mix": warehouse.band_mix_exposure(base),
    }
    index = None
    for name, df in reports.items():
        path = os.path.join(run_dir, name)
        df.write.mode("overwrite").parquet(path)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "rows")
        index = part if index is None else index.unionByName(part)
    return index


CUMULATIVE_BOUNDS = {
    "weibull": ((0.0, 0.3), (1.0, 60.0), (0.1, 10.0)),
    "lognormal": ((0.0, 0.3), (1.0, 5.0), (0.1, 2.0)),
    "gompertz": ((0.0, 0.3), (0.0, 10.0), (0.0, 1.0)),
}


def cumulative_fits(triangle: DataFrame, first: int = 6) -> DataFrame:
    """Weibull, lognormal, Gompertz and bounded-line fits of pooled triangle CGCO per band, plus their ensemble."""
    pts = triangle.filter((F.col("seasoning_month") >= first) & F.col("cgco").isNotNull()).select(
        F.col("fico_band").alias("segment"), F.col("seasoning_month").cast("double").alias("x"),
        F.col("cgco").alias("y"), F.lit(1.0).alias("w"))
    nonlinear = fit.with_fit_quality(fit.fit_segments(pts, ["segment"], CUMULATIVE_BOUNDS, 10)).select(
        F.col("segment").alias("fico_band"), "model", F.lit("cumulative").alias("target"), "alpha", "beta",
        "gamma", "n_points", "r_squared", "rmse", "status")
    line = fit.fit_linear(triangle, first).select(
        "fico_band", F.lit("linear").alias("model"), F.lit("cumulative").alias("target"),
        F.col("slope").alias("alpha"), F.col("intercept").alias("beta"), F.lit(None).cast("double").alias("gamma"),
        "n_points", "r_squared", "rmse", F.lit("ok").alias("status"))
    models = nonlinear.unionByName(line)
    ok = models.filter(F.col("status") == "ok")
    months = pts.select("segment", "x").distinct().join(ok.withColumnRenamed("fico_band", "segment"), "segment")
    preds = months.groupBy("segment", "x").agg(
        F.avg(curve_value(F.col("model"), F.col("x"), F.col("alpha"), F.col("beta"), F.col("gamma"))).alias("p"))
    per_point = pts.join(preds, ["segment", "x"])
    ens = per_point.groupBy("segment").agg(
        F.count(F.lit(1)).cast("int").alias("n_points"), F.sum((F.col("y") - F.col("p")) ** 2).alias("sse"),
        (F.sum(F.col("y") * F.col("y")) - F.sum("y") * F.sum("y") / F.count(F.lit(1))).alias("sstot"))
    ens = fit.with_fit_quality(ens).select(
        F.col("segment").alias("fico_band"), F.lit("ensemble").alias("model"), F.lit("cumulative").alias("target"),
        F.lit(None).cast("double").alias("alpha"), F.lit(None).cast("double").alias("beta"),
        F.lit(None).cast("double").alias("gamma"), "n_points", "r_squared", "rmse", F.lit("ok").alias("status"))
    return models.unionByName(ens)


def notebook_forecast_run(spark: SparkSession, raw: DataFrame, mixes: DataFrame, run_dir: str,
                          as_of: str = "2024-12-01", years: int = 5, horizon: int = 60) -> DataFrame:
    """Gap-fill, fit five cumulative models, compare them and forecast focus quarters per band mix.

    Returns one row per mix and focus quarter: the mix-weighted month-``horizon``
    CGCO of the ensemble (mean of the fitted models) for each band.
    """
    clean = _stored(spark, panel_source.clean_panel(raw), os.path.join(run_dir, "panel"))
    filled = prepare.fill_month_gaps(clean, keep=("fico_band",))
    triangle = _stored(spark, tri.vintage_triangle(filled), os.path.join(run_dir, "triangle"))
    models = _stored(spark, cumulative_fits(triangle), os.path.join(run_dir, "models"))
    models.write.mode("overwrite").parquet(os.path.join(run_dir, "comparison"))
    ok = models.filter((F.col("status") == "ok") & (F.col("model") != "ensemble"))
    at_h = ok.select("fico_band", curve_value(F.col("model"), F.lit(float(horizon)), F.col("alpha"), F.col("beta"),
                                              F.col("gamma")).alias("v")).groupBy("fico_band").agg(
        F.avg("v").alias("band_cgco"))
    per_mix = mixes.join(at_h, "fico_band").groupBy("scenario").agg(
        F.sum(F.col("weight") * F.col("band_cgco")).alias("cgco_at_horizon"),
        F.sum("weight").alias("covered_weight"))
    focus = loans.focus_vintages(clean, as_of, years).select("vintage_quarter").distinct()
    return focus.crossJoin(per_mix).select("scenario", "vintage_quarter", "covered_weight", "cgco_at_horizon")


def backtest(spark: SparkSession, panel: DataFrame, holdout_from: str = "2021-01-01") -> DataFrame:
    """Fit monthly-rate curves without vintages from ``holdout_from`` on; score them on those vintages.

    One row per band and model: holdout cells, bias (mean actual minus
    predicted) and RMSE of the monthly rate, months 6..120.
    """
    triangle = tri.vintage_triangle(panel)
    cut = F.lit(holdout_from).cast("date")
    train = triangle.filter(F.col("vintage_date") < cut)
    curve = tri.average_seasoning_curve(train, tri.aggregate_triangle(train))
    fits = fit.fit_seasoning_curves(curve).filter(F.col("status") == "ok")
    hold = triangle.filter((F.col("vintage_date") >= cut) & F.col("charge_off_rate").isNotNull()
                           & F.col("seasoning_month").between(6, 120))
    j = hold.join(fits.select("fico_band", "model", "alpha", "beta", "gamma"), "fico_band")
    resid = F.col("charge_off_rate") - curve_value(F.col("model"), F.col("seasoning_month"), F.col("alpha"),
                                                   F.col("beta"), F.col("gamma"))
    return j.groupBy("fico_band", "model").agg(
        F.count(F.lit(1)).alias("n"), F.avg(resid).alias("bias"), F.sqrt(F.avg(resid * resid)).alias("rmse"))


def sensitivity(plan: DataFrame, mixes: DataFrame, factors: DataFrame, chosen: DataFrame,
                shocks: tuple[float, ...] = (0.8, 1.0, 1.2), end_date: str = "2029-12-01") -> DataFrame:
    """Lifetime loss of the plan volume under every band mix, curve-level shock and stress factor.

    Shocks scale each chosen curve's amplitude; every combination's total
    loss and loss rate is reported with the overall range of total loss.
    """
    shocked = chosen.withColumn("shock", F.explode(F.array(*[F.lit(s) for s in shocks]))).withColumn(
        "alpha", F.col("alpha") * F.col("shock"))
    allocated = scenarios.allocate_plan(plan, mixes)
    keyed = allocated.join(shocked.select("fico_band", "shock").distinct(), "fico_band")
    fc = forecast.forecast_portfolio(keyed, shocked.drop("source_segment", "r_squared"),
                                     end_date, keys=("scenario", "shock"), curve_keys=("fico_band", "shock"))
    per = fc.groupBy("scenario", "shock").agg(F.sum("loss").alias("base_loss"))
    principal = forecast.with_horizon(allocated, end_date).groupBy("scenario").agg(F.sum("loan_amount").alias("_p"))
    combos = per.join(principal, "scenario").crossJoin((factors.select(
        F.col("scenario").alias("stress"), "factor")))
    everyone = Window.partitionBy()  # one row per combination: mixes x shocks x factors
    out = combos.select(F.col("scenario").alias("mix"), "shock", "stress",
                        (F.col("base_loss") * F.col("factor")).alias("total_loss"), "_p")
    out = out.withColumn("lifetime_loss_rate", F.when(F.col("_p") > 0, F.col("total_loss") / F.col("_p")))
    return out.select("mix", "shock", "stress", "total_loss", "lifetime_loss_rate",
                      (F.max("total_loss").over(everyone) - F.min("total_loss").over(everyone)).alias("loss_range"))
