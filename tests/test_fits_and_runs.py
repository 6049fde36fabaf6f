"""Jobs that have no plain-SQL statement, checked by brute force, by hand,
by held-out accuracy and by round trips through stored tables.

Input rows are built here, small, with odd rows mixed in: an all-zero curve,
null losses and null volumes.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortloss import jobs
from cohortloss.operators import ml
from cohortloss.plans import runs
from cohortloss.sources.tables import read_table
from tests.conftest import assert_rows_match, data_dir

CURVE_SCHEMA = "segment string, vintage string, mob int, cum_loss double, loan_volume double"

# (segment, vintage, ultimate, scale, shape) of the planted vintage curves.
PLANTED = [
    ("auto_web_000001", "2016Q1", 0.08, 20.0, 1.7),
    ("auto_web_000001", "2016Q2", 0.05, 35.0, 2.5),
    ("card_branch_000002", "2017Q3", 0.12, 12.0, 1.1),
]


def _weibull(m, a, s, k):
    return a * (1.0 - np.exp(-np.power(np.maximum(m, 0.0) / s, k)))


@pytest.fixture(scope="module")
def vintage_points(spark):
    rng = np.random.default_rng(7)
    rows = []
    for seg, vin, a, s, k in PLANTED:
        for mob in range(48):
            rows.append((seg, vin, mob, float(_weibull(mob, a, s, k) + rng.normal(0.0, 0.002)), 1000.0 + 10 * mob))
    # A curve with no loss at all, and a point whose volume is unknown.
    rows += [("card_branch_000002", "2018Q1", mob, 0.0, 500.0) for mob in range(20)]
    rows.append(("card_branch_000002", "2017Q3", 48, 0.13, None))
    return spark.createDataFrame(rows, CURVE_SCHEMA)


def _brute_force_sse(x, y, w):
    """Smallest weighted SSE over a fine (scale, shape) grid with the best clamped amplitude."""
    scales = np.linspace(1.0, 60.0, 591)
    shapes = np.linspace(0.5, 5.0, 451)
    hi = 1.5 * float(np.max(y))
    best = np.inf
    for s in scales:
        g = 1.0 - np.exp(-np.power(x[None, :] / s, shapes[:, None]))
        syg, sgg = g @ (w * y), (g * g) @ w
        a = np.clip(np.where(sgg > 0, syg / np.where(sgg > 0, sgg, 1.0), 0.0), 0.0, hi)
        sse = ((y[None, :] - a[:, None] * g) ** 2) @ w
        best = min(best, float(np.min(sse)))
    return best


def test_terminal_model_beats_the_mean_on_held_out_curves(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        early = float(rng.uniform(0.0, 0.02))
        fico = None if i % 37 == 0 else float(rng.uniform(620, 780))
        terminal = 4.0 * early + (780 - (fico or 700)) * 1e-4 + float(rng.normal(0, 0.002))
        rows.append((f"seg_{i % 5}", f"v{i}", early, float(rng.uniform(1e5, 1e6)), fico, float(rng.uniform(10, 40)),
                     terminal, i % 5 == 0))
    table = spark.createDataFrame(rows, "segment string, vintage string, mob_3_loss double, first_volume double, "
                                        "fico_avg double, dti_avg double, terminal double, is_holdout boolean")
    _, errors = ml.train_terminal_model(table, 30, 3, 0.1)
    err = {r.split: r for r in errors.collect()}
    assert err["holdout"].n == 80 and err["train"].n == 320
    assert err["holdout"].rmse < 0.5 * err["holdout"].mean_baseline_rmse


def test_warehouse_reports_read_back_as_the_direct_jobs(spark):
    base_dir = data_dir("sf0.001")
    run_dir = tempfile.mkdtemp(prefix="warehouse-run-")
    index = {r.report: r for r in runs.warehouse_vintage_reports(
        spark, read_table(spark, base_dir, "loan_months"), run_dir).collect()}
    assert set(index) == {"vintage_triangle", "recent_triangle", "loan_summary", "mature_cut", "band_mix"}
    for report, job in [("vintage_triangle", jobs.vintage_triangle_sql), ("recent_triangle", jobs.recent_triangle),
                        ("band_mix", jobs.band_mix_exposure)]:
        direct = job(spark, base_dir)
        stored = spark.read.parquet(os.path.join(run_dir, report))
        assert index[report].rows == direct.count()
        assert_rows_match(stored, [tuple(r) for r in direct.collect()], direct.columns)


def test_sensitivity_without_shock_or_stress_is_the_mix_forecast(spark):
    base_dir = data_dir("sf0.001")
    sens = jobs.sensitivity(spark, base_dir)
    neutral = {r.mix: r.total_loss for r in sens.filter((F.col("shock") == 1.0) & (F.col("stress") == "base")).collect()}
    impact = {r.scenario: r.total_loss for r in jobs.mix_impact(spark, base_dir).collect()}
    assert neutral.keys() == impact.keys()
    for mix, loss in impact.items():
        assert neutral[mix] == pytest.approx(loss, rel=1e-9)
    rng = sens.agg(F.max("total_loss") - F.min("total_loss")).first()[0]
    assert sens.select("loss_range").distinct().first()[0] == pytest.approx(rng, rel=1e-12)


def test_report_folder_reads_back_as_its_inputs(spark):
    base_dir = data_dir("sf0.001")
    out_dir = os.path.join(tempfile.mkdtemp(prefix="report-"), "report")
    portfolio = jobs.forecast_portfolio(spark, base_dir)
    stressed = jobs.stress_scenarios(spark, base_dir)
    metrics = jobs.forecast_metrics(spark, base_dir)
    triangle = jobs.vintage_triangle(spark, base_dir)
    mix = jobs.band_mix(spark, base_dir)
    index = {r.part: r.rows for r in runs.export_report(spark, out_dir, portfolio, metrics, stressed, triangle,
                                                         mix).collect()}
    assert index == {"forecast": portfolio.count(), "metrics": 5 * metrics.count(), "triangle": triangle.count(),
                     "band_mix": mix.count(), "scenarios": stressed.count()}
    scenarios = {r.scenario for r in stressed.select("scenario").distinct().collect()}
    stored = spark.read.parquet(os.path.join(out_dir, "scenarios"))
    for name in scenarios:
        part = os.path.join(out_dir, "scenarios", f"scenario={name}")
        assert os.path.isdir(part)
        want = stressed.filter(F.col("scenario") == name).drop("scenario")
        got = stored.filter(F.col("scenario") == name).select(*want.columns)
        assert_rows_match(got, [tuple(r) for r in want.collect()], want.columns)
    labels = {(r.risk_grade, r.risk_label) for r in spark.read.parquet(os.path.join(out_dir, "band_mix")).collect()}
    assert {(5, "Very High Risk"), (1, "Very Low Risk")} <= labels
    back = spark.read.parquet(os.path.join(out_dir, "metrics"))
    assert ({(r.scenario, r.date) for r in back.filter("metric = 'half_loss_date'").collect()}
            == {(r.scenario, r.half_loss_date) for r in metrics.collect()})
    want = {(r.scenario, r.total_loss) for r in metrics.collect()}
    got = {(r.scenario, r.value) for r in back.filter(F.col("metric") == "total_loss").collect()}
    assert {s for s, _ in got} == {s for s, _ in want}
    for s, v in want:
        assert dict(got)[s] == pytest.approx(v, rel=1e-12)
