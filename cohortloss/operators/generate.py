"""Seeded synthetic panels and loan books sized and shaped after real ones.

A generator first measures a profile from an existing table with Spark (loans
per vintage and band, typical principal, interest, term and monthly default
hazard), then draws a new table of the same shape.  Every cohort is cut into
chunks of loans before they are drawn, so generation spreads evenly over tasks
even when one cohort is huge.
All randomness is a hash of (seed, loan, purpose): the same seed gives the
same table on any cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloss.functions.bands import grade_of
from cohortloss.functions.dates import month_index, month_range, plus_months, quarter_start

FIRST_DEFAULT_MONTH = 6


def uniform(seed: int, *cols: Column | str, salt: str) -> Column:
    """A reproducible uniform draw in (0, 1) from a hash of the seed, a salt and the given columns."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *cols)
    return (F.pmod(h, F.lit(1 << 30)).cast("double") + 0.5) / float(1 << 30)


def normal(seed: int, *cols: Column | str, salt: str) -> Column:
    """Standard normal draw by Box-Muller on two hashed uniforms."""
    u1, u2 = uniform(seed, *cols, salt=salt + "1"), uniform(seed, *cols, salt=salt + "2")
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def one_row_each(groups: DataFrame, n: str, keys: list[str], chunk: int = 10_000) -> DataFrame:
    """``n`` rows for each row of ``groups``, numbered ``i`` from 0.

    Large groups are first cut into chunks, which spread over all tasks.
    """
    chunks = groups.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(n) - 1) / chunk))))
    first = F.col("_chunk") * chunk
    return chunks.repartition(*keys, "_chunk").withColumn(
        "i", F.explode(F.sequence(first, F.least(first + chunk, F.col(n)) - 1))).drop("_chunk")


def panel_profile(panel: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """(cohort counts, band profile) measured from a clean panel.

    Cohorts: loans per vintage and band.  Bands: median principal, mean
    interest, typical term, score range and the monthly default hazard from
    month 6 on (first defaults over loan-months at risk).
    """
    m = "seasoning_month"
    loans = panel.groupBy("loan_id").agg(
        *[F.min_by(c, m).alias(c) for c in ["vintage_date", "fico_band", "fico_score", "loan_amount",
                                             "interest_rate", "term"]],
        F.max(m).alias("_last"), F.min(F.when(F.col("charge_off_flag") == 1, F.col(m))).alias("_default"))
    cohorts = loans.groupBy("vintage_date", "fico_band").agg(F.count(F.lit(1)).alias("loans"))
    at_risk = F.greatest(F.lit(0), F.coalesce(F.col("_default"), F.col("_last")) - FIRST_DEFAULT_MONTH + 1)
    bands = loans.groupBy("fico_band").agg(
        F.percentile_approx("loan_amount", 0.5).alias("median_principal"),
        F.avg("interest_rate").alias("mean_interest"),
        F.mode("term").alias("term"),
        F.min("fico_score").alias("min_score"), F.max("fico_score").alias("max_score"),
        (F.count("_default") / F.greatest(F.sum(at_risk), F.lit(1))).alias("hazard"))
    return cohorts.withColumn("_as_of", F.lit(as_of).cast("date")), bands


def generate_panel(cohorts: DataFrame, bands: DataFrame, seed: int = 42,
                   complete: bool = False, severity: float = 0.8, scale: float = 1.0) -> DataFrame:
    """Draw a monthly panel with ``scale`` x the profiled loans per cohort.

    Each loan reports from month 0 to the earlier of its term and the as-of
    date.  It defaults at most once, at a geometric month from 6 on with the
    band's hazard, losing ``severity`` of its balance.  A complete panel keeps
    reporting a defaulted loan (flag 1, balance 0); an incomplete one stops.
    """
    sized = cohorts.withColumn("n", F.round(F.col("loans") * scale).cast("long")).filter("n > 0")
    # Both tables have a row per vintage and band at most.
    ahead = Window.orderBy("vintage_date", "fico_band").rowsBetween(Window.unboundedPreceding, -1)
    cohorts = sized.withColumn("_start", F.coalesce(F.sum("n").over(ahead), F.lit(0))).join(F.broadcast(bands), "fico_band")
    loans = one_row_each(cohorts, "n", ["vintage_date", "fico_band"]).withColumn("k", F.col("_start") + F.col("i"))
    k = F.col("k")
    principal = F.round(F.col("median_principal") * F.exp(0.3 * normal(seed, k, salt="amount")))
    score = (F.col("min_score") + F.floor(uniform(seed, k, salt="score")
                                          * (F.col("max_score") - F.col("min_score") + 1))).cast("int")
    u = uniform(seed, k, salt="default")
    h = F.least(F.greatest(F.col("hazard"), F.lit(1e-9)), F.lit(0.999999))
    # Months past any term mean "never defaults"; capping keeps the value an int.
    default_month = F.least(F.lit(10_000.0), F.lit(FIRST_DEFAULT_MONTH)
                            + F.floor(F.log(u) / F.log(F.lit(1.0) - h))).cast("int")
    term = F.coalesce(F.col("term"), F.lit(120)).cast("int")
    last = F.least(term, month_index(F.col("_as_of"), F.col("vintage_date")))
    loans = loans.select(
        F.format_string("G%012d", k).alias("loan_id"), "vintage_date", "fico_band",
        score.alias("fico_score"), principal.alias("loan_amount"),
        F.round(F.coalesce(F.col("mean_interest"), F.lit(0.1)) + 0.02 * normal(seed, k, salt="rate"), 4)
        .alias("interest_rate"),
        term.alias("term"), last.alias("_last"), default_month.alias("_default"))
    stop = F.when(F.lit(complete), F.col("_last")).otherwise(F.least(F.col("_last"), F.col("_default")))
    rows = loans.withColumn("seasoning_month", F.explode(month_range(F.lit(0), stop)))
    m = F.col("seasoning_month")
    bal = F.greatest(F.lit(0.0), F.floor(F.col("loan_amount") * (F.lit(1.0) - m / F.col("term"))))
    prior = F.greatest(F.lit(0.0), F.floor(F.col("loan_amount") * (F.lit(1.0) - (m - 1) / F.col("term"))))
    defaulted = m >= F.col("_default")
    return rows.select(
        "loan_id", "vintage_date", plus_months(F.col("vintage_date"), m).alias("report_date"),
        m.cast("int").alias("seasoning_month"), "fico_score", "loan_amount",
        F.when(defaulted, F.lit(1)).otherwise(F.lit(0)).alias("charge_off_flag"),
        F.when(m == F.col("_default"), F.floor(prior * severity)).otherwise(F.lit(0.0)).alias("charge_off_amount"),
        F.when(defaulted, F.lit(0.0)).otherwise(bal).alias("outstanding_balance"),
        "interest_rate", "term", "fico_band", grade_of(F.col("fico_band")).alias("risk_grade"))


def book_profile(book: DataFrame) -> DataFrame:
    """Loans and typical attributes per origination quarter and product of a loan book."""
    lost = F.col("charge_off_date").isNotNull() & (F.col("charge_off_date") >= F.col("vintage_date")) & (F.col("charge_off_amount") > 0)
    months = F.when(lost, month_index(F.col("charge_off_date"), F.col("vintage_date")))
    spread = [x for name, c in (("amount", F.log("loan_amount")), ("score", F.col("fico_score")), ("dti", F.col("dti")))
              for x in (F.avg(c).alias(f"{name}_mean"), F.coalesce(F.stddev_samp(c), F.lit(0.0)).alias(f"{name}_dev"))]
    return book.groupBy(quarter_start(F.col("vintage_date")).alias("quarter"), "product").agg(
        F.count(F.lit(1)).alias("n"), *spread, F.mode("term").alias("term"), F.avg(months).alias("months_to_loss"),
        F.avg(F.when(lost, F.col("charge_off_amount") / F.col("loan_amount"))).alias("severity"),
        F.min("fico_score").alias("score_min"), F.max("fico_score").alias("score_max"), F.max("max_report_date").alias("as_of"))


def generate_loans(profile: DataFrame, seed: int = 42, default_share: float = 0.2) -> DataFrame:
    """Draw a one-row-per-loan table as large as the profiled book; about ``default_share`` of loans charge off.

    Per quarter and product, principal is lognormal, score and debt-to-income are normal within the observed range, and
    a charge-off comes at an exponential age around the observed mean and takes about the observed share of principal.
    """
    rows = one_row_each(profile, "n", ["quarter", "product"])
    key = [F.col("quarter"), F.col("product"), F.col("i")]
    draw = lambda name: F.col(f"{name}_mean") + F.col(f"{name}_dev") * normal(seed, *key, salt=name)
    origin = F.date_add("quarter", F.floor(uniform(seed, *key, salt="day") * 90).cast("int"))
    age = F.greatest(F.lit(1), F.round(-F.log(uniform(seed, *key, salt="age")) * F.coalesce("months_to_loss", F.lit(24.0)))).cast("int")
    severity = F.least(F.lit(1.0), F.coalesce("severity", F.lit(0.5)) * (0.75 + 0.5 * uniform(seed, *key, salt="severity")))
    drawn = rows.select(
        F.format_string("S%016x", F.xxhash64(F.lit(seed), *key)).alias("loan_id"), origin.alias("vintage_date"),
        F.round(F.exp(F.coalesce(draw("amount"), F.lit(9.0))), 2).alias("loan_amount"), F.greatest("as_of", origin).alias("max_report_date"),
        F.greatest("score_min", F.least("score_max", F.round(draw("score")))).cast("int").alias("fico_score"), "term",
        F.round(F.greatest(F.lit(0.0), draw("dti")), 1).alias("dti"), "product", age.alias("_age"), severity.alias("_severity"),
        (uniform(seed, *key, salt="default") < default_share).alias("_lost"))
    return drawn.select(
        "loan_id", "vintage_date", "loan_amount",
        F.greatest("max_report_date", F.when(F.col("_lost"), F.add_months("vintage_date", F.col("_age")))).alias("max_report_date"),
        F.when(F.col("_lost"), F.add_months("vintage_date", F.col("_age"))).alias("charge_off_date"),
        F.when(F.col("_lost"), F.round(F.col("loan_amount") * F.col("_severity"), 2)).otherwise(F.lit(0.0)).alias("charge_off_amount"),
        "fico_score", "term", "dti", "product")
