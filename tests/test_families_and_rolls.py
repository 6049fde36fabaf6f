"""Curve families of the caller, polynomial trends, arrears, recoveries and balances on small worked cases."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from cohortloss.functions.families import  solve
from cohortloss.operators import reconcile, recoveries, rolls
from cohortloss.operators.triangle import vintage_triangle
from cohortloss.sources.panel import clean_panel
from tests.test_cases import raw
from tests.test_reserves_and_restatement import month

D = dt.date


@pytest.fixture
def late_loans(spark):
    # Made-up loans: A falls behind, is charged off and pays some of it later; B leaves; C misses a month.
    v = D(2023, 10, 1)
    rows = [("A", v, month(v, k), k, 610, 1000.0, int(k == 4), 800.0 * (k == 4), 900.0 * (k < 4)) for k in range(5)]
    rows += [("B", v, month(v, k), k, 620, 500.0, 0, 0.0, 450.0) for k in range(4)] + [("C", v, month(v, k), k, 630, 300.0, 0, 0.0, None if k == 2 else 290.0) for k in (0, 2, 4)]
    late = [("A", month(v, 1), 35), ("A", month(v, 1), 31), ("A", month(v, 2), 65), ("A", month(v, 3), 95), ("Z", v, 40)]
    return clean_panel(raw(spark, rows)), spark.createDataFrame(late, "loan_id string, report_date date, days_past_due int")


def test_roll_rates_and_their_projection(spark, late_loans):
    states = rolls.loan_states(*late_loans)
    got = {(r.from_state, r.to_state): (r.loans, r.roll_rate) for r in rolls.roll_rates(states, "2024-02-01").collect()}
    # B stays current three times and leaves; A rolls on; C has gaps, and its last row is of the last month.
    assert got == {("current", "current"): (3, 0.6), ("current", "30-59"): (1, 0.2), ("current", "left"): (1, 0.2), ("30-59", "60-89"): (1, 1.0), ("60-89", "90+"): (1, 1.0), ("90+", "charged_off"): (1, 1.0)}
    rows = rolls.roll_rate_forecast(states, "2023-12-01", months=3).collect()
    actual = {(r.report_date.month, r.state): r.actual_loans for r in rows if r.actual_loans}
    assert actual == {(1, "90+"): 1, (1, "current"): 2, (2, "charged_off"): 1, (2, "left"): 1, (2, "current"): 1, (3, "charged_off"): 1, (3, "left"): 2}
    for _, group in itertools.groupby(sorted(rows, key=lambda r: r.report_date), key=lambda r: r.report_date):
        assert sum(r.projected_loans for r in group) == pytest.approx(3)


def test_recoveries_lower_the_loss(spark, late_loans):
    panel, _ = late_loans
    paid = spark.createDataFrame([(1, "A", D(2024, 3, 5), 100.0, "agency"), (2, "A", D(2024, 4, 5), -20.0, "agency"), (3, "A", D(2024, 1, 5), 8.0, "borrower"),
                                  (4, "A", D(2024, 3, 9), None, "agency"), (5, "Z", D(2024, 3, 9), 70.0, "agency")], "recovery_id long, loan_id string, posted_date date, amount double, channel string")
    net = {r.seasoning_month: r for r in recoveries.net_loss_triangle(panel, vintage_triangle(panel), paid).collect()}
    assert [(m, net[m].charge_off, net[m].recovery, net[m].cumulative_net) for m in sorted(net)] == [
        (0, 0, 0, 0), (1, 0, 0, 0), (2, 0, 0, 0), (3, 0, 8, -8), (4, 800, 0, 792), (5, 0, 100, 692), (6, 0, -20, 712)]
    assert net[6].net_cgco == pytest.approx(712 / 1800)
    curve = recoveries.recovery_curve(panel, paid).orderBy("months_since").collect()
    assert len(curve) == 11 and [r.recovered for r in curve[:4]] == [8, 100, -20, 0]
    assert curve[-1].loss_share == pytest.approx(1 - 88 / 800)


def test_balances_roll_forward(late_loans):
    rows = reconcile.balance_rollforward(late_loans[0]).orderBy("report_date").collect()
    assert [r.closing_balance for r in rows] == [1640, 1640, 1640, 1640, 290]
    assert (rows[0].boarded, rows[4].charge_off, rows[4].departed, rows[4].repaid) == (1640, 800, 450, 100)
