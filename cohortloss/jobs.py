"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``loan_months.parquet``, ``loan_book.parquet``, ...) and returns the
result DataFrame, lazily.  They wire the readers to the operators; the
operators themselves take DataFrames and can be reused on any source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloss.functions.families import TIMING
from cohortloss.operators import book, curves, develop, events, fit, forecast, generate, loans, ml, patterns, prepare
from cohortloss.operators import families, monitor, reconcile, recoveries, reserves, rolls, scenarios, warehouse
from cohortloss.plans import runs
from cohortloss.operators import triangle as tri
from cohortloss.sources import loan_book, restate, updates
from cohortloss.sources import panel as panel_source
from cohortloss.sources.panel import clean_panel
from cohortloss.sources.tables import job_dir, read_table, stored_table


def panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean panel built from ``loan_months``."""
    return clean_panel(read_table(spark, base_dir, "loan_months"))


def _triangle(spark: SparkSession, base_dir: str) -> DataFrame:
    return tri.vintage_triangle(panel(spark, base_dir))


def _aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    return tri.aggregate_triangle(_triangle(spark, base_dir))


# --- triangle and reports read from it -------------------------------------

def vintage_triangle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sums, monthly rate and CGCO per vintage, band and month on book."""
    return _triangle(spark, base_dir)


def aggregate_triangle(spark: SparkSession, base_dir: str) -> DataFrame:
    """The triangle rolled up across bands, with dollar-weighted ratios."""
    return _aggregate(spark, base_dir)


def latest_cgco(spark: SparkSession, base_dir: str) -> DataFrame:
    """CGCO of each vintage and band at its latest month on book."""
    return tri.latest_cgco(_triangle(spark, base_dir))


def incremental_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly charge-offs over the cohort's initial principal."""
    return tri.incremental_loss(_triangle(spark, base_dir))


def rate_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vintage x month grid of the dollar-weighted monthly rate."""
    return tri.rate_matrix(_aggregate(spark, base_dir))


def cgco_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vintage x every sixth month grid of band-averaged CGCO."""
    return tri.cgco_matrix(_triangle(spark, base_dir))


def latest_vintage_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """CGCO curve of each band's newest vintage since 2020."""
    return tri.latest_vintage_curves(_triangle(spark, base_dir))


def check_cgco_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row, null and out-of-range counts of triangle CGCO."""
    return tri.check_cgco_bounds(_triangle(spark, base_dir))


def average_seasoning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean monthly rate across vintages per band and month, and overall."""
    t = _triangle(spark, base_dir)
    return tri.average_seasoning_curve(t, tri.aggregate_triangle(t))


def cgco_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of cohorts' latest CGCO per band."""
    return tri.cgco_distribution(tri.latest_cgco(_triangle(spark, base_dir)))


def approx_cgco_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate CGCO percentiles per band over all triangle cells."""
    return tri.approx_cgco_quantiles(_triangle(spark, base_dir))


# --- per-loan and per-band reports over the clean panel --------------------

def loan_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per loan."""
    return loans.loan_summary(panel(spark, base_dir))


def cgco_through_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort, charge-offs up to month 72 over principal."""
    return loans.cgco_through_month(panel(spark, base_dir), 72)


def band_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band shares of each vintage's originations."""
    return loans.band_mix(panel(spark, base_dir))


def portfolio_quality_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Principal-weighted mean risk grade per vintage."""
    return loans.portfolio_quality_trend(panel(spark, base_dir))


def data_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row profile of the clean panel."""
    return loans.data_summary(panel(spark, base_dir))


def band_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and principal per band with shares."""
    return loans.band_distribution(panel(spark, base_dir))


def panel_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reporting completeness per vintage."""
    return loans.panel_coverage(panel(spark, base_dir))


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar year, month and age of every panel row."""
    return loans.calendar_features(panel(spark, base_dir))


def vintage_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter start of each vintage."""
    return loans.vintage_quarter(panel(spark, base_dir))


def focus_vintages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarters recent enough to forecast (as of 2024-12-01, five years)."""
    return loans.focus_vintages(panel(spark, base_dir), "2024-12-01", 5)


def band_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band shares of charged-off dollars and their Herfindahl index."""
    return loans.band_concentration(panel(spark, base_dir))


def default_count_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative defaulted loans by month per band."""
    return events.default_count_curve(panel(spark, base_dir))


def charge_off_timing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defaults by month and mean default month per band."""
    return events.charge_off_timing(panel(spark, base_dir))


def charge_off_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of positive charge-off amounts per band."""
    return events.charge_off_severity(panel(spark, base_dir))


def band_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per band with loss and timing figures."""
    p = panel(spark, base_dir)
    return events.band_report(p, tri.vintage_triangle(p))


def early_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rates and CGCO at months 6, 12, 18 with mean loan attributes per cohort."""
    p = panel(spark, base_dir)
    return patterns.early_performance(p, tri.vintage_triangle(p))


def monthly_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean month-12 rate by band and origination month."""
    return patterns.monthly_seasonality(_triangle(spark, base_dir))


def yearly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean month-12 rate by band and origination year."""
    return patterns.yearly_trend(_triangle(spark, base_dir))


def quality_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average-tie ranks of month-12 and month-18 rates per cohort."""
    return patterns.quality_score(_triangle(spark, base_dir))


def best_worst_vintages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three best and three worst vintages per band."""
    return patterns.best_worst_vintages(patterns.quality_score(_triangle(spark, base_dir)))


def mature_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime CGCO per quarter and band, actual or month-72 plus margin."""
    return patterns.mature_performance(panel(spark, base_dir), "2024-12-01", 72, 96, 0.01)


# --- warehouse-form reports over raw tape rows -----------------------------

def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "loan_months")


def vintage_triangle_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse triangle with distinct counts and zero-guarded ratios."""
    return warehouse.vintage_triangle_sql(_raw(spark, base_dir))


def recent_triangle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse triangle of vintages since as-of minus five years."""
    return warehouse.recent_triangle(_raw(spark, base_dir), "2024-12-01", 5)


def band_mix_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse band mix over all loan-month rows."""
    return warehouse.band_mix_exposure(_raw(spark, base_dir))


def approx_distinct_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct loans per vintage on the raw tapes."""
    return warehouse.approx_distinct_loans(_raw(spark, base_dir))


# --- curve library ---------------------------------------------------------

def _library(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "curve_library")


def _chosen(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.best_curve(_library(spark, base_dir), curves.band_dimension(spark))


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved curves side by side, ranked by R² within segment and target."""
    return curves.model_comparison(_library(spark, base_dir))


def best_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each band's monthly-rate curve, falling back to the aggregate curve."""
    return _chosen(spark, base_dir)


def evaluate_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every approved curve on months 1..60."""
    return curves.evaluate_curves(_library(spark, base_dir))


def weibull_life_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timing life table of each approved Weibull curve."""
    return curves.weibull_life_table(_library(spark, base_dir))


def model_disagreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread of approved monthly-rate curves per segment and month."""
    return curves.model_disagreement(_library(spark, base_dir))


def mix_cgco_at_horizon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-60 CGCO of each band mix."""
    return curves.mix_cgco_at_horizon(read_table(spark, base_dir, "band_mixes"), _library(spark, base_dir))


def focus_vintage_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-60 CGCO per focus quarter and band."""
    focus = loans.focus_vintages(panel(spark, base_dir), "2024-12-01", 5)
    return curves.focus_vintage_forecast(focus, _library(spark, base_dir))


def single_point_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime CGCO per cohort from its latest observation and the band's timing curve."""
    return curves.single_point_projection(tri.latest_cgco(_triangle(spark, base_dir)), _library(spark, base_dir))


# --- forecasts and scenarios -----------------------------------------------

def _plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "origination_plan")


def _band_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecast_band(_plan(spark, base_dir), _chosen(spark, base_dir), 60)


def forecast_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """60-month forecast of every plan row from its band's curve."""
    return _band_forecast(spark, base_dir)


def forecast_vintage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band forecasts summed per planned vintage."""
    return forecast.forecast_vintage(_band_forecast(spark, base_dir))


def forecast_final_cgco(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast CGCO at month 60 per planned vintage and band."""
    return forecast.forecast_final_cgco(_band_forecast(spark, base_dir), 60)


def forecast_equal_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """One 100m vintage split equally over the observed bands that have a curve."""
    bands = panel(spark, base_dir).select("fico_band").distinct()
    return forecast.forecast_equal_mix(bands, _chosen(spark, base_dir), "2025-01-01", 100_000_000.0, 3000, 60)


def quality_adjustment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seasonality and trend multiplier per planned vintage and band."""
    t = _triangle(spark, base_dir)
    return forecast.quality_adjustment(_plan(spark, base_dir), patterns.monthly_seasonality(t),
                                       patterns.yearly_trend(t))


def _portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecast_portfolio(_plan(spark, base_dir), _chosen(spark, base_dir), "2029-12-01")


def forecast_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar-month forecast of the whole plan to 2029-12."""
    return _portfolio(spark, base_dir).select("report_date", "balance", "loss", "cum_loss", "rate")


def _stressed(spark: SparkSession, base_dir: str) -> DataFrame:
    return scenarios.stress_scenarios(_portfolio(spark, base_dir), read_table(spark, base_dir, "stress_factors"))


def stress_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Portfolio forecast under each stress factor."""
    return _stressed(spark, base_dir)


def forecast_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures per stress scenario."""
    return scenarios.forecast_metrics(_stressed(spark, base_dir))


def vintage_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Herfindahl index of forecast losses across planned vintages."""
    return scenarios.vintage_concentration(forecast.forecast_vintage(_band_forecast(spark, base_dir)))


def scenario_risk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loss, peak rate, lifetime loss rate and volatility per stress scenario."""
    return scenarios.scenario_risk_summary(_stressed(spark, base_dir), _plan(spark, base_dir), "2029-12-01")


def allocate_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Origination plan per band mix."""
    return scenarios.allocate_plan(_plan(spark, base_dir), read_table(spark, base_dir, "band_mixes"))


def observed_mix_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Origination plan with the band mix observed in the book."""
    first = loans.first_rows(panel(spark, base_dir), ["fico_band", "loan_amount"])
    return scenarios.observed_mix_plan(first, _plan(spark, base_dir))


def mix_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast losses of the plan volume under each band mix."""
    return scenarios.mix_impact(_plan(spark, base_dir), read_table(spark, base_dir, "band_mixes"),
                                _chosen(spark, base_dir), "2029-12-01", "prime_tilt")


# --- loss-curve development ------------------------------------------------

def _curves(spark: SparkSession, base_dir: str) -> DataFrame:
    return develop.clean_curves(read_table(spark, base_dir, "loss_curves"))


def _pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    return develop.development_pattern(_curves(spark, base_dir), 60)


def development_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical cumulative curve, increments and shares per segment."""
    return _pattern(spark, base_dir)


def scaling_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ultimate loss by scaling the latest loss by the typical share."""
    return develop.scaling_estimate(_curves(spark, base_dir), _pattern(spark, base_dir), 60)


def additive_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ultimate loss by adding the typical increments still to come."""
    return develop.additive_estimate(_curves(spark, base_dir), _pattern(spark, base_dir), 60)


def compare_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaling and additive ultimates side by side."""
    c, p = _curves(spark, base_dir), _pattern(spark, base_dir)
    return develop.compare_estimates(develop.scaling_estimate(c, p, 60), develop.additive_estimate(c, p, 60))


def curve_maturity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each curve has flattened."""
    return develop.curve_maturity(_curves(spark, base_dir))


def training_vintages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curves selected for model training."""
    c = _curves(spark, base_dir)
    return develop.training_vintages(c, develop.curve_maturity(c))


def decompose_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terminal loss and relative shape of each long curve."""
    return develop.decompose_curves(_curves(spark, base_dir))


def vintage_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Early-life features per curve for terminal-loss models."""
    return develop.vintage_features(_curves(spark, base_dir), read_table(spark, base_dir, "vintage_profiles"))


def forecast_arima(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each curve extended to 60 points with an AR(1) on its differences."""
    return develop.forecast_arima(_curves(spark, base_dir), 60, 6)


# --- ingestion and panel preparation ---------------------------------------

def ingest_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the tapes and write the clean panel, quarantine and rule counts."""
    raw = read_table(spark, base_dir, "loan_months")
    return panel_source.ingest_panel(spark, raw, job_dir(spark, "ingest_panel"))


def fill_month_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every month 0..last per loan, gaps filled without loss."""
    return prepare.fill_month_gaps(panel(spark, base_dir))


def complete_charged_off(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charged-off loans completed to their cohort's last month."""
    return prepare.complete_charged_off(panel(spark, base_dir))


def defer_early_charge_offs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge-offs before month 6 booked in month 6."""
    return prepare.defer_early_charge_offs(panel(spark, base_dir))


def prepare_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed, deferred panel with calendar age."""
    return prepare.prepare_panel(panel(spark, base_dir))


def panel_to_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per loan collapsed from the panel."""
    return prepare.panel_to_loans(panel(spark, base_dir))


def _book(spark: SparkSession, base_dir: str) -> DataFrame:
    return loan_book.resolve_book(read_table(spark, base_dir, "loan_book"))


def ingest_loan_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate, resolve and write the loan book."""
    raw = read_table(spark, base_dir, "loan_book")
    return loan_book.ingest_loan_book(spark, raw, job_dir(spark, "ingest_loan_book"))


def loans_to_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly panel expanded from the loan book."""
    return book.loans_to_panel(_book(spark, base_dir))


def loan_cgco_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """CGCO by month after each product's first origination."""
    return book.loan_cgco_curve(_book(spark, base_dir), "product", 60)


def loan_final_cgco(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime charge-offs over principal by product and overall."""
    return book.loan_final_cgco(_book(spark, base_dir), "product", "ALL")


# --- curve fitting ----------------------------------------------------------

def _seasoning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _triangle(spark, base_dir)
    return tri.average_seasoning_curve(t, tri.aggregate_triangle(t))


def fit_seasoning_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weibull, lognormal and Gompertz fits of each band's mean monthly rate."""
    return fit.fit_seasoning_curves(_seasoning_curve(spark, base_dir), 10)


def fit_aggregate_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weibull fit of the dollar-weighted mean monthly rate of all bands."""
    return fit.fit_aggregate_curve(_seasoning_curve(spark, base_dir))


def fit_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded line through pooled CGCO per band."""
    return fit.fit_linear(_triangle(spark, base_dir), 6, 1.0)


def fit_ensemble(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the fitted monthly-rate models per band, scored on the same points."""
    curve = _seasoning_curve(spark, base_dir)
    return fit.fit_ensemble(fit.fit_seasoning_curves(curve, 10), fit.seasoning_points(curve))


def _vintage_fits(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _curves(spark, base_dir)
    return fit.fit_vintage_weibull(c, develop.training_vintages(c, develop.curve_maturity(c)))


def fit_vintage_weibull(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume-weighted Weibull loss curve per selected vintage."""
    return _vintage_fits(spark, base_dir)


def extend_vintage_weibull(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vintage Weibull fits extended over months 0..72."""
    return fit.extend_vintage_weibull(_vintage_fits(spark, base_dir), _curves(spark, base_dir), 72)


def fit_segment_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weibull timing shape per segment from 2015-2017 vintages."""
    return fit.fit_segment_shape(_curves(spark, base_dir), 2015, 2017, 6)


def anchored_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each curve forecast from the segment shape anchored at its loss by month 36."""
    c = _curves(spark, base_dir)
    return fit.anchored_forecast(c, fit.fit_segment_shape(c, 2015, 2017, 6), 36, 6, 143)


def upsert_panel_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the tapes, then merge the correction feed into the stored panel in place."""
    work = job_dir(spark, "upsert_panel_updates")
    panel_source.ingest_panel(spark, read_table(spark, base_dir, "loan_months"), work)
    feed = read_table(spark, base_dir, "panel_updates")
    return updates.apply_updates(spark, os.path.join(work, "panel"), feed, os.path.join(work, "merge"))


# --- models, generators and end-to-end runs --------------------------------

def _ml_table(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _curves(spark, base_dir)
    feats = develop.vintage_features(c, read_table(spark, base_dir, "vintage_profiles"))
    return ml.training_table(feats, develop.decompose_curves(c, 12))


def train_terminal_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted-tree terminal-loss model: error on the training and holdout splits."""
    table = stored_table(spark, _ml_table(spark, base_dir), "training")
    _, errors = ml.train_terminal_model(table, 100, 4, 0.1)
    return errors


def forecast_from_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curves of the holdout vintages: predicted terminal times the segment's mean shape."""
    c = _curves(spark, base_dir)
    feats = develop.vintage_features(c, read_table(spark, base_dir, "vintage_profiles"))
    decomposed = develop.decompose_curves(c, 12)
    table = stored_table(spark, ml.training_table(feats, decomposed), "training")
    model, _ = ml.train_terminal_model(table, 100, 4, 0.1)
    new = feats.join(table.filter(~F.col("is_holdout")).select("segment", "vintage"), ["segment", "vintage"],
                     "left_anti")
    terminals = model.transform(new).withColumnRenamed("prediction", "predicted_terminal")
    train_shapes = decomposed.join(table.filter(~F.col("is_holdout")).select("segment", "vintage"),
                                   ["segment", "vintage"], "left_semi")
    return ml.forecast_from_shape(terminals, ml.mean_shape(train_shapes))


def actual_plus_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """One series per curve: actual losses, then the vintage Weibull forecast to month 72."""
    c = _curves(spark, base_dir)
    fits = fit.fit_vintage_weibull(c, develop.training_vintages(c, develop.curve_maturity(c)))
    return develop.actual_plus_forecast(c, fit.extend_vintage_weibull(fits, c, 72))


def generate_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Synthetic incomplete panel with the cohort sizes and band profile of the tapes."""
    cohorts, bands = generate.panel_profile(panel(spark, base_dir), "2024-12-01")
    return generate.generate_panel(cohorts, bands, seed=42, complete=False)


def generate_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Synthetic loan book with the size, products and attributes of the resolved loan book."""
    return generate.generate_loans(generate.book_profile(_book(spark, base_dir)), seed=42)


def _run_dir(spark: SparkSession, name: str) -> str:
    return job_dir(spark, name)


def portfolio_forecast_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean panel to stressed portfolio metrics and a report folder."""
    return runs.portfolio_forecast_run(spark, read_table(spark, base_dir, "loan_months"), _plan(spark, base_dir),
                                       read_table(spark, base_dir, "stress_factors"),
                                       _run_dir(spark, "portfolio_forecast_run"))


def warehouse_vintage_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five warehouse reports from one stored base table."""
    return runs.warehouse_vintage_reports(spark, read_table(spark, base_dir, "loan_months"),
                                          _run_dir(spark, "warehouse_vintage_reports"))


def notebook_forecast_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap fill, five cumulative models and focus-quarter forecasts per band mix."""
    return runs.notebook_forecast_run(spark, read_table(spark, base_dir, "loan_months"),
                                      read_table(spark, base_dir, "band_mixes"),
                                      _run_dir(spark, "notebook_forecast_run"))


def export_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report folder of forecast, metrics, stress scenarios, triangle and band mix; returns its index."""
    p = panel(spark, base_dir)
    triangle = tri.vintage_triangle(p)
    portfolio = _portfolio(spark, base_dir)
    stressed = scenarios.stress_scenarios(portfolio, read_table(spark, base_dir, "stress_factors"))
    return runs.export_report(spark, _run_dir(spark, "export_report"), portfolio,
                              scenarios.forecast_metrics(stressed), stressed, triangle, loans.band_mix(p))


def backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seasoning curves fitted without 2021+ vintages, scored on them."""
    return runs.backtest(spark, panel(spark, base_dir), "2021-01-01")


def sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime loss under curve shocks, band mixes and stress factors."""
    return runs.sensitivity(_plan(spark, base_dir), read_table(spark, base_dir, "band_mixes"),
                            read_table(spark, base_dir, "stress_factors"), _chosen(spark, base_dir))


# --- watching a book --------------------------------------------------------

def segment_triangle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triangle per product and band, over first-month and over all originated principal."""
    return monitor.segment_triangle(panel(spark, base_dir))


def loan_book_triangle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triangle of the one-row-per-loan book, to compare with the servicing panel."""
    return monitor.loan_book_triangle(book.loans_to_panel(_book(spark, base_dir), keep=("fico_score",)))


def vintage_watch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cohort's loss to date against earlier vintages of its band at the same age."""
    return monitor.vintage_watch(_triangle(spark, base_dir))


def default_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of loans not yet charged off by age and band, loans observed for a short time included."""
    return monitor.default_survival(_book(spark, base_dir))


def mix_stress_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly loss of every band mix under every stress factor."""
    return monitor.mix_stress_schedule(read_table(spark, base_dir, "band_mixes"), read_table(spark, base_dir, "stress_factors"), _library(spark, base_dir))


def r_squared_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which curve family fits which band, as a table of R²."""
    return monitor.r_squared_matrix(_library(spark, base_dir))


def offending_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every out-of-range value of the tapes per rule, with the rows that carry it."""
    return panel_source.offending_values(read_table(spark, base_dir, "loan_months"))


# --- reserves, reconciliation and restatement -------------------------------

def expected_credit_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loss still expected on every open loan, per band and stress scenario."""
    return reserves.expected_credit_loss(panel(spark, base_dir), _chosen(spark, base_dir), read_table(spark, base_dir, "stress_factors"), "2024-12-01")


def cgco_grid_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vintage x every sixth month grid of CGCO: observed cells, then forecasts."""
    t = _triangle(spark, base_dir)
    return curves.cgco_grid_forecast(tri.cgco_matrix(t), tri.latest_cgco(t), _library(spark, base_dir))


def cgco_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cohort's loss ratios and default counts under every definition in use."""
    return reconcile.cgco_reconciliation(panel(spark, base_dir))


def triangle_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store panel and triangle, apply the correction feed to both, and report the cohorts it touches."""
    work = job_dir(spark, "triangle_restatement")
    panel_path, triangle_path = os.path.join(work, "panel"), os.path.join(work, "triangle")
    stored = panel_source.ingest_panel(spark, read_table(spark, base_dir, "loan_months"), work)
    restate.store_triangle(spark, tri.vintage_triangle(stored), triangle_path)
    return restate.restate_triangle(spark, panel_path, triangle_path, read_table(spark, base_dir, "panel_updates"), os.path.join(work, "merge"))


def balance_rollforward(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each band's balance goes from one month to the next."""
    return reconcile.balance_rollforward(panel(spark, base_dir))


# --- recoveries, arrears and repayment ---------------------------------------

def net_loss_triangle(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vintage triangle after money collected on charged-off loans."""
    p = panel(spark, base_dir)
    return recoveries.net_loss_triangle(p, tri.vintage_triangle(p), read_table(spark, base_dir, "recoveries"))


def recovery_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of charged-off money recovered by months since charge-off."""
    return recoveries.recovery_curve(panel(spark, base_dir), read_table(spark, base_dir, "recoveries"))


def _states(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolls.loan_states(panel(spark, base_dir), read_table(spark, base_dir, "delinquencies"))


def roll_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How loans move between current, late, charged off and gone from month to month."""
    return rolls.roll_rates(_states(spark, base_dir), "2024-12-01")


def roll_rate_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans per state in 2024 as projected by earlier roll rates, beside what happened."""
    return rolls.roll_rate_forecast(stored_table(spark, _states(spark, base_dir), "loan-states"), "2023-12-01")


def default_prepayment_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares of loans defaulted, prepaid, matured and open by age and band."""
    return monitor.default_prepayment_shares(_book(spark, base_dir), "2024-12-01")


# --- further curve fits -------------------------------------------------------

def fit_custom_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-parameter timing curves fitted to every cohort's cumulative loss."""
    fits = families.fit_families(families.cohort_points(_triangle(spark, base_dir)), TIMING, tri.COHORT)
    return fits.select(*tri.COHORT, "model", F.col("parameters")[0].alias("p1"), F.col("parameters")[1].alias("p2"), "n_points", "sse", "r_squared", "rmse")


def fit_polynomial_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Polynomial loss trends per band, with the degree that best predicts vintage years left out."""
    return families.fit_polynomial_trend(_triangle(spark, base_dir))
