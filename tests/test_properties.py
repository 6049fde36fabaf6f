"""Properties that must hold on real sample tables, and checks against brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import uuid

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortloss import jobs
from cohortloss.functions.curves import normal_cdf
from cohortloss.operators import develop, generate, prepare
from cohortloss.operators import triangle as tri
from cohortloss.operators.develop import ar1_objective, solve_ar1
from cohortloss.sources.loan_book import resolve_book
from cohortloss.sources.panel import clean_panel, ingest_panel, split_panel
from cohortloss.sources.tables import read_table
from cohortloss.sources.updates import apply_updates
from cohortloss.streaming.loan_book import run_loan_book_stream
from cohortloss.streaming.triangle import run_triangle_stream
from cohortloss.streaming.violations import count_violations, run_violation_stream
from tests.conftest import assert_rows_match, data_dir

KEY = ["loan_id", "seasoning_month"]


@pytest.fixture(scope="module")
def odd_panel(spark):
    return clean_panel(read_table(spark, data_dir("odd"), "loan_months")).cache()


def _loss_by_loan(df):
    return {r.loan_id: round(r.s, 6) for r in df.groupBy("loan_id").agg(F.sum("charge_off_amount").alias("s")).collect()}


def test_preparation_conserves_losses_and_keys(odd_panel):
    before = _loss_by_loan(odd_panel)
    for out in (prepare.complete_charged_off(odd_panel), prepare.defer_early_charge_offs(odd_panel),
                prepare.prepare_panel(odd_panel), prepare.fill_month_gaps(odd_panel)):
        assert _loss_by_loan(out) == before
        assert out.groupBy(*KEY).count().filter("count > 1").count() == 0


def test_completion_is_idempotent(odd_panel):
    once = prepare.complete_charged_off(odd_panel, keep=("fico_band", "term"))
    again = prepare.complete_charged_off(once.drop("is_filled"), keep=("fico_band", "term"))
    assert again.filter("is_filled").count() == 0
    assert again.count() == once.count()


def test_preparation_is_idempotent(odd_panel):
    once = prepare.prepare_panel(odd_panel)
    twice = prepare.prepare_panel(once)
    assert once.columns == twice.columns and once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0


def test_cgco_never_falls_and_shares_sum_to_one(spark, odd_panel):
    t = tri.vintage_triangle(odd_panel)
    w = F.lag("cgco").over(Window.partitionBy("vintage_date", "fico_band").orderBy("seasoning_month"))
    assert t.withColumn("_p", w).filter(F.col("cgco") < F.col("_p") - 1e-12).count() == 0
    mix = jobs.band_mix(spark, data_dir("odd"))
    sums = mix.groupBy("vintage_date").agg(F.sum("amount_pct").alias("a"), F.sum("count_pct").alias("c")).collect()
    assert all(abs(r.a - 1) < 1e-9 and abs(r.c - 1) < 1e-9 for r in sums)


def test_repartitioning_changes_nothing(spark):
    d = data_dir("odd")
    a = jobs.vintage_triangle(spark, d)
    b = tri.vintage_triangle(clean_panel(read_table(spark, d, "loan_months").repartition(7, "received_at")))
    assert_rows_match(b, [tuple(r) for r in a.collect()], a.columns)


def test_ingest_rerun_and_replayed_updates_are_stable(spark):
    d = data_dir("odd")
    out = tempfile.mkdtemp(prefix="ingest-")
    raw = read_table(spark, d, "loan_months")
    first = ingest_panel(spark, raw, out).collect()
    second = ingest_panel(spark, raw, out)
    assert_rows_match(second, [tuple(r) for r in first], second.columns)
    feed = read_table(spark, d, "panel_updates")
    panel_path = os.path.join(out, "panel")
    once = [tuple(r) for r in apply_updates(spark, panel_path, feed, os.path.join(out, "m1")).collect()]
    twice = apply_updates(spark, panel_path, feed, os.path.join(out, "m2"))
    assert_rows_match(twice, once, twice.columns)


def test_stream_survives_restart(spark):
    d = data_dir("odd")
    raw = read_table(spark, d, "loan_months")
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    # Arrivals up to 2020 land first; the stream runs and stops; then the rest lands.
    split = F.col("received_at") < F.lit("2020-01-01").cast("timestamp_ntz")
    raw.filter(split).repartitionByRange(4, "received_at").write.parquet(os.path.join(landing, "a"))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    run_triangle_stream(spark, landing, raw.schema, out, ckpt, files_per_batch=2)
    raw.filter(~split).repartitionByRange(4, "received_at").write.parquet(os.path.join(landing, "b"))
    result = run_triangle_stream(spark, landing, raw.schema, out, ckpt, files_per_batch=2)
    expected = jobs.vintage_triangle(spark, d)
    assert_rows_match(result, [tuple(r) for r in expected.collect()], expected.columns, rel=1e-7)


def test_stream_state_has_one_entry_per_loan_and_year_on_disk(spark):
    raw = read_table(spark, data_dir("sf0.001"), "loan_months")
    work = tempfile.mkdtemp(prefix="state-")
    raw.write.parquet(os.path.join(work, "landing"))
    run_triangle_stream(spark, os.path.join(work, "landing"), raw.schema, os.path.join(work, "out"), os.path.join(work, "ckpt"))
    accepted, _ = split_panel(raw)
    years = accepted.select("loan_id", F.floor(F.col("seasoning_month") / 12)).distinct().count()
    state = spark.read.format("statestore").load(os.path.join(work, "ckpt", "triangle"))
    assert state.count() == years < accepted.count() / 5
    names = [name for _, _, files in os.walk(os.path.join(work, "ckpt", "triangle", "state")) for name in files]
    assert any(name.endswith(".changelog") for name in names)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_loan_book_stream_ignores_order_and_repeats(spark):
    raw = read_table(spark, data_dir("odd"), "loan_book")
    # Made-up deliveries: the book, then an older and a newer row of one loan, one without principal, and the book again.
    first = raw.where("LOAN_AMOUNT > 0").orderBy("LOAN_ID").first()
    newer = first.asDict() | {"MAX_REPORT_DATE": dt.date(2030, 1, 1), "FICO_SCORE": None}
    more = spark.createDataFrame([newer, first.asDict() | {"MAX_REPORT_DATE": dt.date(1990, 1, 1)}, newer | {"MAX_REPORT_DATE": dt.date(2031, 1, 1), "LOAN_AMOUNT": 0.0}], raw.schema)
    work = tempfile.mkdtemp(prefix="book-")
    landing, out, ckpt = (os.path.join(work, n) for n in ("landing", "out", "ckpt"))
    for rows in (more, raw.repartition(3), raw.repartition(2)):
        rows.write.parquet(os.path.join(landing, uuid.uuid4().hex))
        got = run_loan_book_stream(spark, landing, raw.schema, out, ckpt, files_per_batch=2)
    expected = resolve_book(raw.union(more))
    assert_rows_match(got, [tuple(r) for r in expected.collect()], expected.columns)
    assert got.where((F.col("loan_id") == first.LOAN_ID) & (F.year("max_report_date") == 2030) & F.col("fico_score").isNull()).count() == 1
    assert spark.read.parquet(os.path.join(out, "quarantine")).where("loan_amount = 0").count() >= 1


def test_violation_stream_equals_batch_count(spark):
    d = data_dir("odd")
    raw = read_table(spark, d, "loan_months")
    work = tempfile.mkdtemp(prefix="viol-")
    raw.repartitionByRange(5, "received_at").write.parquet(os.path.join(work, "landing"))
    got = run_violation_stream(spark, os.path.join(work, "landing"), raw.schema, os.path.join(work, "out"),
                               os.path.join(work, "ckpt"), files_per_batch=2)
    want = count_violations(raw)
    assert_rows_match(got, [tuple(r) for r in want.collect()], want.columns)


def test_approximate_queries_within_their_bounds(spark):
    d = data_dir("sf0.01")
    raw = read_table(spark, d, "loan_months")
    exact = {r.vintage_date: r.n for r in raw.groupBy("vintage_date").agg(F.count_distinct("loan_id").alias("n")).collect()}
    for r in jobs.approx_distinct_loans(spark, d).collect():
        assert abs(r.loans - exact[r.vintage_date]) <= 0.02 * exact[r.vintage_date]
    t = jobs.vintage_triangle(spark, d).filter(F.col("cgco").isNotNull())
    values = {}
    for r in t.select("fico_band", "cgco").collect():
        values.setdefault(r.fico_band, []).append(r.cgco)
    for r in jobs.approx_cgco_quantiles(spark, d).collect():
        v = np.sort(values[r.fico_band])
        n = len(v)
        lo, hi = np.searchsorted(v, r.cgco, "left"), np.searchsorted(v, r.cgco, "right")
        assert lo - 0.01 * n <= r.p * n <= hi + 0.01 * n


def test_ar1_matches_brute_force():
    rng = np.random.default_rng(7)
    for _ in range(20):
        d = rng.normal(size=rng.integers(5, 40))
        a, b = np.sum(d * d), np.sum(d[1:] * d[:-1])
        c = a - d[0] ** 2 - d[-1] ** 2
        m = len(d)
        grid = np.linspace(-0.99999, 0.99999, 400001)
        brute = grid[np.argmin(ar1_objective(grid, a, b, c, m))]
        phi = solve_ar1(np.array([a]), np.array([b]), np.array([c]), np.array([float(m)]))[0]
        assert ar1_objective(phi, a, b, c, m) <= ar1_objective(brute, a, b, c, m) + 1e-9


def test_arima_forecast_shape(spark):
    out = jobs.forecast_arima(spark, data_dir("sf0.001"))
    per = out.groupBy("segment", "vintage").agg(F.count(F.lit(1)).alias("n"), F.max("position").alias("p")).collect()
    assert per and all(r.n == max(60, r.p) and r.p >= 60 for r in per)


def test_generators_are_seeded_and_valid(spark):
    d = data_dir("sf0.001")
    cohorts, bands = generate.panel_profile(jobs.panel(spark, d), "2024-12-01")
    g1 = generate.generate_panel(cohorts, bands, seed=3, complete=True)
    g2 = generate.generate_panel(cohorts, bands, seed=3, complete=True)
    assert g1.exceptAll(g2).count() == 0
    assert clean_panel(g1.withColumn("product", F.lit("card")).withColumn(
        "received_at", F.current_timestamp())).count() == g1.count()
    loans = g1.select("loan_id").distinct().count()
    assert loans == cohorts.agg(F.sum("loans")).first()[0]
    profile = generate.book_profile(jobs._book(spark, d))
    book = generate.generate_loans(profile, seed=1)
    size = book.select("loan_id").distinct().count()
    assert size == profile.agg(F.sum("n")).first()[0]
    share = book.filter(F.col("charge_off_date").isNotNull()).count() / size
    assert 0.15 < share < 0.25


def test_normal_cdf_in_both_tails(spark):
    rows = spark.createDataFrame([(k / 10 - 12,) for k in range(241)], "z double").select("z", normal_cdf(F.col("z")).alias("p")).collect()
    assert all(r.p == pytest.approx(0.5 * math.erfc(-r.z / math.sqrt(2)), rel=1e-7, abs=0) for r in rows)


@pytest.mark.parametrize("job", [jobs.extend_vintage_weibull, jobs.actual_plus_forecast])
def test_forecasts_fit_many_curves_per_call(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().toString()
    assert "MapInArrow" in plan and "FlatMapGroupsInPandas" not in plan
