"""Reserves, grid forecasts, reconciliation and restated triangles on small worked cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cohortloss.operators import curves, reconcile, reserves
from cohortloss.operators.triangle import cgco_matrix, latest_cgco, vintage_triangle
from cohortloss.sources import restate
from cohortloss.sources.panel import clean_panel, ingest_panel
from cohortloss.sources.tables import current_version, job_dir
from tests.test_cases import raw

D = dt.date
CURVE = "fico_band string, model string, alpha double, beta double, gamma double"


def month(first: dt.date, k: int) -> dt.date:
    return D(first.year + (first.month - 1 + k) // 12, (first.month - 1 + k) % 12 + 1, 1)


def test_expected_loss_is_the_sum_over_months(spark):
    # Made-up loans: open ones of several ages, one past its term, a missing balance and term, a loss and one that stopped reporting.
    now = D(2024, 12, 1)
    loans = [("A", 610, 10, 36, 900.0), ("B", 640, 2, 24, 500.0), ("C", 630, 40, 36, 80.0), ("D", 620, 12, None, None), ("E", 760, 5, 12, 100.0), ("F", 790, 5, 9, 100.0)]
    rows = []
    for name, score, age, term, balance in loans:
        first = month(now, -age)
        rows += [(name, first, month(first, k), k, score, 1200.0, 0, 0.0, balance if k == age else 1.0, 0.1, term) for k in (0, age)]
    rows += [("X", D(2024, 1, 1), now, 11, 610, 1000.0, 1, 50.0, 0.0, 0.1, 36), ("Y", D(2024, 1, 1), D(2024, 11, 1), 10, 610, 1000.0, 0, 0.0, 900.0, 0.1, 36)]
    line = spark.createDataFrame([("600-649", "linear", 0.001, 0.002, None)], CURVE)
    factors = spark.createDataFrame([("base", 1.0), ("bad", 2.0)], "scenario string, factor double")
    got = {(r.scenario, r.fico_band): r for r in reserves.expected_credit_loss(clean_panel(raw(spark, rows)), line, factors, "2024-12-01").collect()}
    expected = 0.0
    for age, term, balance in [(10, 36, 900.0), (2, 24, 500.0), (12, 120, 1200.0 * 0.9)]:
        expected += sum((0.001 * m + 0.002) * balance * (term - m) / (term - age) for m in range(max(age + 1, 6), term + 1))
    assert (got["base", "600-649"].open_loans, got["base", "600-649"].balance) == (4, pytest.approx(900 + 500 + 80 + 1080))
    assert got["base", "600-649"].expected_loss == pytest.approx(expected)
    assert got["bad", "600-649"].loss_rate == pytest.approx(2 * expected / 2560)
    assert (got["base", "750-799"].open_loans, got["base", "750-799"].expected_loss) == (2, None)


def test_grid_goes_on_from_each_bands_last_point(spark):
    # Made-up cohort: one band seen to month 7, another to month 6, and a third without a curve.
    v = D(2020, 1, 1)
    rows = [(f"{s}", v, month(v, k), k, s, 1000.0, int(k == 5), 100.0 * (k == 5), 0.0) for s, last in ((610, 7), (660, 6), (810, 7)) for k in range(last + 1)]
    t = vintage_triangle(clean_panel(raw(spark, rows)))
    library = spark.createDataFrame([(b, "weibull", "cumulative", "ok", 0.2, 10.0, 1.0) for b in ("600-649", "650-699")],
                                    "segment string, model string, target string, status string, alpha double, beta double, gamma double")
    got = {r.seasoning_month: r for r in curves.cgco_grid_forecast(cgco_matrix(t), latest_cgco(t), library, max_month=18).collect()}
    assert [(m, got[m].is_forecast, got[m].band_count) for m in sorted(got)] == [(6, False, 3), (12, True, 2), (18, True, 2)]

    def rise(a, b):
        return 0.2 * (2.718281828459045 ** (-a / 10) - 2.718281828459045 ** (-b / 10))

    assert got[12].mean_cgco == pytest.approx(0.1 + (rise(7, 12) + rise(6, 12)) / 2, abs=1e-9)


def test_definitions_side_by_side(spark):
    # Made-up cohort: a loan boarded late, and a flag that persists.
    v = D(2021, 1, 1)
    rows = [("A", v, month(v, k), k, 700, 1000.0, int(k > 0), 300.0 * (k == 1), 0.0) for k in range(4)]
    rows += [("B", v, month(v, k), k, 700, 500.0, 0, 0.0, 500.0) for k in (2, 3)]
    r = reconcile.cgco_reconciliation(clean_panel(raw(spark, rows))).first()
    assert (r.first_month_principal, r.originated_principal, r.loan_month_principal) == (1000.0, 1500.0, 5000.0)
    assert (r.cgco_first_month, r.cgco_originated, r.cgco_loan_months) == pytest.approx((0.3, 0.2, 0.06))
    assert (r.default_loans, r.flag_rows) == (1, 3)


def test_only_touched_cohorts_are_restated(spark):
    # Made-up panel of three bands and a feed that changes one, repeats a value in another and names an unknown loan.
    v, at = D(2022, 1, 1), dt.datetime(2025, 1, 5)
    rows = [(f"L{s}", v, month(v, k), k, s, 1000.0, 0, 0.0, 900.0) for s in (610, 660, 810) for k in range(3)]
    work = job_dir(spark, "restate")
    panel_path, triangle_path = os.path.join(work, "panel"), os.path.join(work, "triangle")
    before = restate.store_triangle(spark, vintage_triangle(ingest_panel(spark, raw(spark, rows), work)), triangle_path).collect()
    feed = spark.createDataFrame([
        (1, "L610", 3, month(v, 3), "upsert", 1, 250.0, 0.0, at), (2, "L610", 1, month(v, 1), "delete", None, None, None, at),
        (3, "L660", 2, month(v, 2), "upsert", 0, 0.0, 900.0, at), (4, "gone", 2, month(v, 2), "upsert", 0, 0.0, 900.0, at), (5, "L810", 9, month(v, 9), "delete", None, None, None, at),
    ], "update_id long, loan_id string, seasoning_month int, report_date date, op string, charge_off_flag int, charge_off_amount double, outstanding_balance double, received_at timestamp")
    report = restate.restate_triangle(spark, panel_path, triangle_path, feed, os.path.join(work, "merge")).collect()
    assert sorted((r.fico_band, r.seasoning_month, r.change) for r in report) == [
        ("600-649", 0, "kept"), ("600-649", 1, "removed"), ("600-649", 2, "kept"), ("600-649", 3, "added"), *[("650-699", k, "kept") for k in range(3)]]
    after = restate.read_triangle(spark, triangle_path).collect()
    assert {r for r in after if r.fico_band != "600-649"} == {r for r in before if r.fico_band != "600-649"}
    assert {r.seasoning_month: r.cgco for r in after if r.fico_band == "600-649"} == {0: 0.0, 2: 0.0, 3: 0.25}
    version = current_version(spark, triangle_path)
    again = restate.restate_triangle(spark, panel_path, triangle_path, feed, os.path.join(work, "merge"))
    assert again.where("change != 'kept'").isEmpty()
    assert current_version(spark, triangle_path) == version
