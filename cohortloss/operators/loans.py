"""Per-loan summaries and the reports that count each loan once.

A loan's origination attributes come from its earliest month present.  Rows
are first reduced per loan (one partial aggregate keyed by loan id, which no
cohort skew can concentrate), and only then per cohort or band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloss.functions.bands import grade_of
from cohortloss.functions.dates import quarter_start


def _ratio(num, den):
    return F.when(den > 0, num / den)


def loan_summary(panel: DataFrame) -> DataFrame:
    """One row per loan: origination attributes, month span, losses, final balance."""
    m = "seasoning_month"
    return panel.groupBy("loan_id").agg(
        F.min_by("vintage_date", m).alias("vintage_date"),
        F.min_by("fico_score", m).alias("fico_score"),
        F.min_by("fico_band", m).alias("fico_band"),
        F.min_by("loan_amount", m).alias("loan_amount"),
        F.min(m).alias("first_month"),
        F.max(m).alias("last_month"),
        F.sum("charge_off_amount").alias("total_charge_off"),
        F.max_by("outstanding_balance", m).alias("final_balance"),
        F.max(F.when(F.col("charge_off_flag") == 1, 1).otherwise(0)).cast("int").alias("charged_off"),
    )


def first_rows(panel: DataFrame, columns: list[str]) -> DataFrame:
    """Each loan's earliest-month row, restricted to ``columns`` (plus the id)."""
    m = "seasoning_month"
    return panel.groupBy("loan_id").agg(*[F.min_by(c, m).alias(c) for c in columns])


def cgco_through_month(panel: DataFrame, through: int = 72) -> DataFrame:
    """Per cohort: charge-offs booked up to month ``through`` over principal counted once per loan."""
    m = "seasoning_month"
    per_loan = panel.groupBy("vintage_date", "fico_band", "loan_id").agg(
        F.min_by("loan_amount", m).alias("principal"),
        F.sum(F.when(F.col(m) <= through, F.col("charge_off_amount"))).alias("through"),
    )
    out = per_loan.groupBy("vintage_date", "fico_band").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("principal").alias("total_principal"),
        F.coalesce(F.sum("through"), F.lit(0.0)).alias("charge_off_through"),
    )
    return out.withColumn(
        "cgco_through",
        F.when(F.col("total_principal") > 0, F.col("charge_off_through") / F.col("total_principal"))
        .otherwise(F.lit(0.0)))


def band_mix(panel: DataFrame) -> DataFrame:
    """Share of each band in each vintage's originations, by principal and by count."""
    loans = first_rows(panel, ["vintage_date", "fico_band", "loan_amount"])
    cells = loans.groupBy("vintage_date", "fico_band").agg(
        F.count(F.lit(1)).alias("loan_count"), F.sum("loan_amount").alias("total_principal"))
    w = Window.partitionBy("vintage_date")
    return cells.select(
        "vintage_date", "fico_band", grade_of(F.col("fico_band")).alias("risk_grade"),
        "loan_count", "total_principal",
        F.sum("total_principal").over(w).alias("vintage_principal"),
        F.sum("loan_count").over(w).alias("vintage_loans"),
    ).withColumns({
        "amount_pct": _ratio(F.col("total_principal"), F.col("vintage_principal")),
        "count_pct": _ratio(F.col("loan_count"), F.col("vintage_loans")),
    })


def portfolio_quality_trend(panel: DataFrame) -> DataFrame:
    """Principal-weighted mean risk grade per vintage over graded loans."""
    loans = first_rows(panel, ["vintage_date", "risk_grade", "loan_amount"])
    graded = F.col("risk_grade").isNotNull()
    out = loans.groupBy("vintage_date").agg(
        F.sum(F.when(graded, F.col("loan_amount"))).alias("graded_principal"),
        F.sum(F.when(graded, F.col("risk_grade") * F.col("loan_amount"))).alias("_weighted"),
    )
    return out.select("vintage_date", "graded_principal",
                      _ratio(F.col("_weighted"), F.col("graded_principal")).alias("avg_risk_grade"))


def data_summary(panel: DataFrame) -> DataFrame:
    """One-row profile of the panel."""
    per_loan = panel.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("rows"), F.collect_set("vintage_date").alias("vintages"),
        F.min_by("loan_amount", "seasoning_month").alias("principal"),
        F.sum("charge_off_flag").alias("flags"), F.count("charge_off_flag").alias("flagged"),
        F.sum("fico_score").alias("scores"), F.count("fico_score").alias("scored"))
    per_vintage = per_loan.withColumn("vintage_date", F.explode_outer("vintages")).groupBy("vintage_date").agg(*[
        F.sum(F.when(F.col("vintage_date").eqNullSafe(F.get("vintages", F.lit(0))), F.col(c))).alias(c)
        for c in ("rows", "principal", "flags", "flagged", "scores", "scored")],
        F.count_if(F.col("vintage_date").eqNullSafe(F.get("vintages", F.lit(0)))).alias("loans"))
    return per_vintage.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum("loans"), F.lit(0)).alias("loan_count"),
        F.count("vintage_date").alias("vintage_count"),
        F.min("vintage_date").alias("min_vintage"),
        F.max("vintage_date").alias("max_vintage"),
        F.sum("principal").alias("total_principal"),
        (F.sum("flags") / F.sum("flagged")).alias("mean_charge_off_flag"),
        (F.sum("scores") / F.sum("scored")).alias("mean_fico_score"),
    )


def band_distribution(panel: DataFrame) -> DataFrame:
    """Rows and principal (each loan once) per band, with their shares."""
    m = "seasoning_month"
    per_loan = panel.groupBy("fico_band", "loan_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min_by("loan_amount", m).alias("principal"))
    cells = per_loan.groupBy("fico_band").agg(
        F.sum("rows").alias("row_count"), F.sum("principal").alias("loan_principal"))
    w = Window.partitionBy()  # one row per band: a handful of rows
    return cells.select(
        "fico_band", "row_count",
        (F.col("row_count") / F.sum("row_count").over(w)).alias("row_share"),
        "loan_principal",
        _ratio(F.col("loan_principal"), F.sum("loan_principal").over(w)).alias("principal_share"),
    )


def panel_coverage(panel: DataFrame) -> DataFrame:
    """Per vintage: loans, rows, rows per loan, last month and loans that stop early."""
    per_loan = panel.groupBy("vintage_date", "loan_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("seasoning_month").alias("last"))
    cohort_last = panel.groupBy("vintage_date").agg(F.max("seasoning_month").alias("cohort_last_month"))
    # One row per origination month: small whatever the tape's size, and a large cohort isn't dealt to one task.
    joined = per_loan.join(F.broadcast(cohort_last), "vintage_date")
    out = joined.groupBy("vintage_date").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("rows").alias("row_count"),
        F.first("cohort_last_month").alias("cohort_last_month"),
        F.count_if(F.col("last") < F.col("cohort_last_month")).alias("loans_short"),
    )
    return out.select("vintage_date", "loan_count", "row_count",
                      (F.col("row_count") / F.col("loan_count")).alias("mean_rows_per_loan"),
                      F.col("cohort_last_month").cast("int").alias("cohort_last_month"), "loans_short")


def calendar_features(panel: DataFrame) -> DataFrame:
    """Year and month of both dates and the calendar age in months."""
    return panel.select(
        "loan_id", "seasoning_month",
        F.year("vintage_date").alias("vintage_year"), F.month("vintage_date").alias("vintage_month"),
        F.year("report_date").alias("report_year"), F.month("report_date").alias("report_month"),
    ).withColumn("vintage_age_months",
                 (F.col("report_year") - F.col("vintage_year")) * 12
                 + (F.col("report_month") - F.col("vintage_month")))


def vintage_quarter(panel: DataFrame) -> DataFrame:
    """Each vintage date with its quarter start and distinct loans."""
    return panel.groupBy("vintage_date").agg(F.count_distinct("loan_id").alias("loan_count")).select(
        "vintage_date", quarter_start(F.col("vintage_date")).alias("vintage_quarter"), "loan_count")


def focus_vintages(panel: DataFrame, as_of: str = "2024-12-01", years: int = 5) -> DataFrame:
    """Quarter starts on or after ``as_of`` minus ``years`` with their distinct loans."""
    cutoff = F.add_months(F.lit(as_of).cast("date"), -12 * years)
    q = panel.select(quarter_start(F.col("vintage_date")).alias("vintage_quarter"), "loan_id")
    return q.filter(F.col("vintage_quarter") >= cutoff).groupBy("vintage_quarter").agg(
        F.count_distinct("loan_id").alias("loan_count"))


def band_concentration(panel: DataFrame) -> DataFrame:
    """Each band's share of charged-off dollars and the Herfindahl index over bands."""
    cells = panel.groupBy("fico_band").agg(F.sum("charge_off_amount").alias("total_charge_off"))
    w = Window.partitionBy()  # one row per band
    shared = cells.withColumn("loss_share", _ratio(F.col("total_charge_off"), F.sum("total_charge_off").over(w)))
    return shared.withColumn("hhi", F.sum(F.col("loss_share") * F.col("loss_share")).over(w))
