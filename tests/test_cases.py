"""Small hand-worked cases with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortloss import jobs
from cohortloss.functions.bands import band_of
from cohortloss.operators import book, develop, events, loans, monitor, prepare, warehouse
from cohortloss.operators import curves as curves_of
from cohortloss.operators import triangle as tri
from cohortloss.plans import runs
from cohortloss.sources import panel, updates
from cohortloss.sources.panel import clean_panel
from tests.conftest import data_dir

D = dt.date
RAW_SCHEMA = ("loan_id string, vintage_date date, report_date date, seasoning_month int, fico_score int, "
              "loan_amount double, charge_off_flag int, charge_off_amount double, outstanding_balance double, "
              "interest_rate double, term int, fico_band string, risk_grade int, product string, "
              "received_at timestamp")


def raw(spark, rows):
    full = [r + (None,) * (15 - len(r)) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


@pytest.fixture
def small_panel(spark):
    # Made up for the test: three cohorts of one vintage, two of them with a loss.
    v = D(2017, 3, 1)
    months = [D(2017, 3, 1), D(2017, 4, 1), D(2017, 5, 1)]
    return raw(spark, [
        ("N1", v, months[0], 0, 612, 8000.0, 0, 0.0, 8000.0), ("N1", v, months[1], 1, 612, 8000.0, 0, 0.0, 7700.0),
        ("N1", v, months[2], 2, 612, 8000.0, 1, 2000.0, 0.0),
        ("N2", v, months[0], 0, 633, 12000.0, 0, 0.0, 12000.0), ("N2", v, months[2], 2, 633, 12000.0, 0, 0.0, 11000.0),
        ("N3", v, months[0], 0, 781, 20000.0, 0, 0.0, 20000.0),
        ("N4", v, months[0], 0, 555, 5000.0, 0, 0.0, 5000.0), ("N4", v, months[1], 1, 555, 5000.0, 1, 3000.0, 0.0),
    ])


def test_small_triangle(small_panel):
    t = {(r.fico_band, r.seasoning_month): r for r in tri.vintage_triangle(clean_panel(small_panel)).collect()}
    assert len(t) == 6
    assert t[("600-649", 2)].cgco == pytest.approx(0.1)  # 2000 of 8000 + 12000
    assert t[("<600", 1)].cgco == pytest.approx(0.6)
    assert t[("<600", 1)].charge_off_rate is None  # no balance is left to relate the loss to
    sql_form = {(r.fico_band, r.seasoning_month): r for r in warehouse.vintage_triangle_sql(small_panel).collect()}
    assert sql_form[("<600", 1)].charge_off_rate == 0.0


def test_small_cut_and_mix(small_panel):
    p = clean_panel(small_panel)
    assert {r.fico_band: r.cgco_through for r in loans.cgco_through_month(p, 1).collect()} == {
        "600-649": 0.0, "750-799": 0.0, "<600": pytest.approx(0.6)}
    mix = {r.fico_band: r.amount_pct for r in loans.band_mix(p).collect()}
    assert mix == {"600-649": pytest.approx(4 / 9), "750-799": pytest.approx(4 / 9), "<600": pytest.approx(1 / 9)}


def test_small_deferral(small_panel):
    out = {(r.loan_id, r.seasoning_month): r for r in prepare.defer_early_charge_offs(clean_panel(small_panel)).collect()}
    assert {k: r.charge_off_amount for k, r in out.items() if r.charge_off_amount} == {("N1", 6): 2000.0, ("N4", 6): 3000.0}
    assert {k for k, r in out.items() if r.charge_off_flag} == {("N1", 6), ("N4", 6)}


def test_completion_by_hand(spark):
    # Made up for the test: P charges off in month 2; Q lacks month 3.
    v = D(2019, 2, 1)
    rows = [("P", v, D(2019, 2 + m, 1), m, 690, 600.0, int(m == 2), 300.0 * (m == 2), 500.0 * (m < 2), 0.1, 48) for m in (0, 1, 2)]
    rows += [("Q", v, D(2019, 2 + m, 1), m, 655, 1000.0, 0, 0.0, 900.0, 0.1, 60) for m in (0, 1, 2, 4)]
    p = clean_panel(raw(spark, rows))
    done = prepare.complete_charged_off(p)
    assert done.count() == 10
    added = {(r.loan_id, r.seasoning_month, r.report_date, r.charge_off_flag, r.outstanding_balance) for r in done.collect() if r.is_filled}
    assert added == {("P", 3, D(2019, 5, 1), 1, 0.0), ("P", 4, D(2019, 6, 1), 1, 0.0), ("Q", 3, D(2019, 5, 1), 0, 950.0)}
    assert events.charge_off_timing(p).collect()[0].mean_charge_off_month == 2.0
    to_term = {r.loan_id: (r.n, r.last) for r in prepare.complete_charged_off(p, through="term").groupBy("loan_id").agg(
        F.count("*").alias("n"), F.max("seasoning_month").alias("last")).collect()}
    assert to_term == {"P": (49, 48), "Q": (61, 60)}
    again = prepare.complete_charged_off(done)
    assert sorted(again.collect()) == sorted(done.collect())
    prepared = prepare.prepare_panel(p)
    assert sorted(prepare.prepare_panel(prepared).collect(), key=str) == sorted(prepared.collect(), key=str)
    # A panel whose gaps were filled and that has ages is still to be completed and deferred.
    filled = prepare.fill_month_gaps(p, keep=("fico_band", "risk_grade")).withColumn("vintage_age_months", F.lit(0))
    got = {(r.seasoning_month, r.charge_off_flag, r.charge_off_amount) for r in prepare.prepare_panel(filled).where("loan_id = 'P'").collect()}
    assert got == {(m, 0, 0.0) for m in range(5)} | {(6, 1, 300.0)}


def test_severity_median(spark):
    # Made up for the test: an even and an odd number of losses, with repeats.
    v = D(2020, 1, 1)
    losses = {610: [10.0, 10.0, 10.25, 10.75, 99.0, 400.0], 710: [7.5, 7.5, 7.5], 810: [1.0, 5.0]}
    rows = [(f"{s}-{i}", v, v, 0, s, 1000.0, 1, x, 0.0) for s, xs in losses.items() for i, x in enumerate(xs)]
    got = {r.fico_band: r["median"] for r in events.charge_off_severity(clean_panel(raw(spark, rows))).collect()}
    assert got == {"600-649": 10.5, "700-749": 7.5, "800+": 3.0}


def test_band_edges(spark):
    scores = [299, 300, 599, 600, 649, 650, 799, 800, 850, 851, None]
    df = spark.createDataFrame([(s,) for s in scores], "s int")
    got = [r.b for r in df.select(band_of(F.col("s")).alias("b")).collect()]
    assert got == ["<600", "<600", "<600", "600-649", "600-649", "650-699", "750-799", "800+", "800+", "800+", None]
    got_sql = [r.b for r in df.select(band_of(F.col("s"), "<600").alias("b")).collect()]
    assert got_sql[-1] == "<600"


def test_ids_and_rules(spark):
    # Invented rows: placeholder ids, a kept id with a trailing space, and rule breakers.
    v = D(2020, 1, 1)
    base = (v, v, 0, 700, 1000.0, 0, 0.0, 1000.0)
    rows = [(i,) + base for i in [None, "", "  ", "nan", "None", "A ", "A"]]
    rows += [("B", v, v, 0, 299, 1000.0, 0, 0.0, 1.0), ("C", v, v, 0, 700, 0.0, 0, 0.0, 1.0),
             ("D", v, v, 0, 700, 1000.0, 2, 0.0, 1.0), ("E", v, v, -1, 700, 1000.0, 0, 0.0, 1.0),
             ("F", v, v, 0, 700, 1000.0, 0, -5.0, 1.0), ("G", v, v, 0, 700, None, 0, 0.0, 1.0)]
    ids = sorted(r.loan_id for r in clean_panel(raw(spark, rows)).collect())
    assert ids == ["A", "A "]


def test_latest_arrival_wins(spark):
    # Invented re-sent row: the later arrival restates the balance.
    v = D(2020, 1, 1)
    rows = [("A", v, v, 0, 700, 1000.0, 0, 0.0, 900.0, None, None, None, None, "card", dt.datetime(2020, 1, 2)),
            ("A", v, v, 0, 700, 1000.0, 0, 0.0, 950.0, None, None, None, None, "card", dt.datetime(2020, 3, 2)),
            ("A", v, v, 0, 700, 1000.0, 0, 0.0, 950.0, None, None, None, None, "card", dt.datetime(2020, 3, 2))]
    out = clean_panel(raw(spark, rows)).collect()
    assert len(out) == 1 and out[0].outstanding_balance == 950.0
    assert out[0].fico_band == "700-749" and out[0].risk_grade == 3


BOOK_SCHEMA = ("loan_id string, vintage_date date, loan_amount double, max_report_date date, "
               "charge_off_date date, charge_off_amount double, fico_score int, term int, dti double, "
               "product string")


def test_loan_book_cgco(spark):
    # Made up for the test: one of two loans loses a quarter of its principal.
    b = spark.createDataFrame([
        ("B1", D(2019, 2, 10), 4000.0, D(2022, 2, 10), D(2019, 8, 5), 1000.0, 705, 36, 21.0, "x"),
        ("B2", D(2019, 3, 20), 6000.0, D(2022, 3, 20), None, None, 745, 36, 18.0, "x"),
    ], BOOK_SCHEMA)
    assert {r.product: r.cgco for r in book.loan_final_cgco(b).collect()} == {"x": pytest.approx(0.1), "ALL": pytest.approx(0.1)}
    curve = {r.month: r.cgco for r in book.loan_cgco_curve(b).collect()}
    assert curve[5] == 0.0 and curve[6] == pytest.approx(0.1) and curve[60] == pytest.approx(0.1)


def test_healthy_loans_stay_healthy(spark):
    # Made up for the test: S never charges off, T does in its second month.
    b = spark.createDataFrame([
        ("S", D(2021, 1, 15), 1200.0, D(2021, 4, 15), None, None, 705, 12, None, "x"),
        ("T", D(2021, 1, 15), 1200.0, D(2021, 4, 15), D(2021, 2, 1), 700.0, 705, 12, None, "x"),
    ], BOOK_SCHEMA)
    rows = {(r.loan_id, r.seasoning_month): (r.charge_off_flag, r.charge_off_amount, r.outstanding_balance) for r in book.loans_to_panel(b).collect()}
    assert [rows["S", m] for m in range(4)] == [(0, 0.0, pytest.approx(1200 - 100 * m)) for m in range(4)]
    assert [rows["T", m] for m in range(4)] == [(0, 0.0, 1200.0), (1, 700.0, 0.0), (1, 0.0, 0.0), (1, 0.0, 0.0)]


def test_month_end_anchor(spark):
    # Invented loans: anchor 31 January; losses on the one-month cutoff and a day after it.
    b = spark.createDataFrame([
        ("A", D(2020, 1, 31), 100.0, D(2021, 1, 1), D(2020, 2, 29), 10.0, 700, 12, None, "x"),
        ("B", D(2020, 1, 31), 100.0, D(2021, 1, 1), D(2020, 3, 1), 20.0, 700, 12, None, "x"),
    ], BOOK_SCHEMA)
    curve = {r.month: r.cum_charge_off for r in book.loan_cgco_curve(b, horizon=3).collect()}
    assert curve == {1: 10.0, 2: 30.0, 3: 30.0}


def test_loss_curves_by_hand(spark):
    # Made up for the test: one curve climbs steadily, the other is flat from month 5 on.
    curves = {"2016Q3": [m / 100 for m in range(12)], "2017Q1": [0, 0.03, 0.05, 0.07, 0.075] + [0.08] * 7}
    rows = [("s", v, m, float(x), 5e5) for v, xs in curves.items() for m, x in enumerate(xs)]
    c = spark.createDataFrame(rows, "segment string, vintage string, mob int, cum_loss double, loan_volume double")
    prof = spark.createDataFrame([("s", v, 701.0, 22.0, 40) for v in curves],
                                 "segment string, vintage string, fico_avg double, dti_avg double, loan_count bigint")
    assert {r.vintage: r.terminal for r in develop.decompose_curves(c).collect()} == {"2016Q3": pytest.approx(0.11), "2017Q1": pytest.approx(0.08)}
    assert {r.vintage: r.mob_3_loss for r in develop.vintage_features(c, prof).collect()} == {"2016Q3": pytest.approx(0.03), "2017Q1": pytest.approx(0.07)}
    assert {r.vintage: r.mature for r in develop.curve_maturity(c).collect()} == {"2016Q3": False, "2017Q1": True}


def test_focus_quarters_of_later_vintages(spark):
    # Made up for the test: a quarter after the reporting date keeps its forecast.
    focus = spark.createDataFrame([(D(2025, 1, 1),), (D(2024, 10, 1),)], "vintage_quarter date")
    library = spark.createDataFrame([("700-749", "weibull", "cumulative", 0.1, 20.0, 1.0, 0.9, 0.01, 50, "ok")],
                                    "segment string, model string, target string, alpha double, beta double, gamma double, "
                                    "r_squared double, rmse double, n_points int, status string")
    assert {r.vintage_quarter for r in curves_of.focus_vintage_forecast(focus, library).collect()} == {D(2025, 1, 1), D(2024, 10, 1)}


def test_updates_empty_a_year_and_survive_a_stop(spark, tmp_path):
    # Made up for the test: every row of the 2019 loan is deleted; a write that was cut short lies beside the panel.
    rows = [(i, D(y, 1, 1), D(y, 1 + m, 1), m, 700, 100.0, 0, 0.0, 90.0) for i, y in (("A", 2019), ("B", 2020)) for m in range(3)]
    panel.ingest_panel(spark, raw(spark, rows), str(tmp_path))
    path = str(tmp_path / "panel")
    cut = tmp_path / "panel_versions" / "000002" / "vintage_year=2019"
    cut.mkdir(parents=True)
    feed = spark.createDataFrame([(m, "A", m, D(2019, 1 + m, 1), "delete", None, None, None, dt.datetime(2025, 1, 1)) for m in range(3)],
                                 "update_id bigint, loan_id string, seasoning_month int, report_date date, op string, charge_off_flag int, "
                                 "charge_off_amount double, outstanding_balance double, received_at timestamp")
    assert panel.read_clean_panel(spark, path).count() == 6
    merged = updates.apply_updates(spark, path, feed, str(tmp_path / "work"))
    assert [r.loan_id for r in merged.collect()] == ["B"] * 3


def test_ensemble_has_as_many_points_as_its_members(spark):
    # Made up for the test: two vintages share their cumulative loss at every month.
    t = spark.createDataFrame([("700-749", D(2019, q, 1), m, 0.05 * (1 - 2.0 ** (-m / 9))) for q in (1, 4) for m in range(6, 40)],
                              "fico_band string, vintage_date date, seasoning_month int, cgco double")
    points = {r.model: r.n_points for r in runs.cumulative_fits(t).collect()}
    assert set(points.values()) == {68} and "ensemble" in points


def test_loan_book_triangle_by_hand(spark):
    # Made up for the test: two loans of one month, one of them lost in its second month.
    b = spark.createDataFrame([
        ("S", D(2021, 1, 15), 1200.0, D(2021, 3, 15), None, None, 705, 12, None, "x"),
        ("T", D(2021, 1, 3), 600.0, D(2021, 3, 3), D(2021, 2, 1), 300.0, 749, 12, None, "x"),
    ], BOOK_SCHEMA)
    rows = {r.seasoning_month: r for r in monitor.loan_book_triangle(book.loans_to_panel(b, keep=("fico_score",))).collect()}
    assert {r.vintage_date for r in rows.values()} == {D(2021, 1, 1)} and {r.loan_count for r in rows.values()} == {2}
    assert [rows[m].cgco for m in range(3)] == [0.0, pytest.approx(1 / 6), pytest.approx(1 / 6)]
    assert rows[1].charge_off_rate == pytest.approx(300 / 1100)


def test_originated_principal_counts_late_loans(spark):
    # Made up for the test: the second loan of the cohort is first seen in month 1.
    v = D(2020, 1, 1)
    rows = [("A", v, v, 0, 710, 100.0, 0, 0.0, 100.0), ("A", v, D(2020, 2, 1), 1, 710, 100.0, 1, 50.0, 0.0), ("B", v, D(2020, 2, 1), 1, 720, 300.0, 0, 0.0, 300.0)]
    last = {r.seasoning_month: r for r in monitor.segment_triangle(clean_panel(raw(spark, rows)).fillna("card", ["product"])).collect()}[1]
    assert (last.cgco, last.originated_principal, last.cgco_originated) == (0.5, 400.0, 0.125)


def test_stressed_mix_matches_the_horizon_loss(spark):
    d = data_dir("sf0.001")
    at_60 = {r.scenario: r.cgco_60 for r in jobs.mix_cgco_at_horizon(spark, d).collect()}
    rows = jobs.mix_stress_schedule(spark, d).where("month = 60").join(jobs.read_table(spark, d, "stress_factors").withColumnRenamed("scenario", "stress"), "stress").collect()
    assert rows and all(r.cum_loss == pytest.approx(r.factor * at_60[r.mix]) for r in rows)


def test_strict_validation_names_the_values(spark):
    # Made up for the test: one impossible score on two rows.
    v = D(2020, 1, 1)
    bad = raw(spark, [("A", v, v, 0, 299, 100.0, 0, 0.0, 1.0), ("B", v, v, 0, 299, 100.0, 0, 0.0, 1.0)])
    with pytest.raises(ValueError, match="score_range: 2 rows, such as 299"):
        panel.require_valid(bad)
    assert panel.require_valid(bad.withColumn("fico_score", F.lit(700))).count() == 2
