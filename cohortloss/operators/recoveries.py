"""Money collected after loans were charged off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloss.functions.dates import month_index
from cohortloss.operators.loans import first_rows
from cohortloss.operators.triangle import COHORT


def counted(recoveries: DataFrame) -> DataFrame:
    """Recoveries with an amount; negative ones are reversals."""
    return recoveries.select("loan_id", "posted_date", "amount").where(F.col("amount").isNotNull() & ~F.isnan("amount"))


def net_loss_triangle(panel: DataFrame, triangle: DataFrame, recoveries: DataFrame) -> DataFrame:
    """The vintage triangle after recoveries, each counted in the cohort of its loan's first row and in the month it was posted.

    Months in which a cohort only recovers money are listed too.  Net loss may fall from one month to the next.
    """
    month = F.greatest(F.lit(0), month_index(F.col("posted_date"), F.col("vintage_date")))
    paid = counted(recoveries).join(first_rows(panel, COHORT), "loan_id").groupBy(*COHORT, month.alias("seasoning_month")).agg(F.sum("amount").alias("recovery"))
    cells = triangle.select(*COHORT, "seasoning_month", "total_charge_off", "total_principal").join(paid, [*COHORT, "seasoning_month"], "full")
    cells = cells.select(*COHORT, F.col("seasoning_month").cast("int").alias("seasoning_month"), "total_principal",
                         F.coalesce("total_charge_off", F.lit(0.0)).alias("charge_off"), F.coalesce("recovery", F.lit(0.0)).alias("recovery"))
    cells = cells.withColumn("net_charge_off", F.col("charge_off") - F.col("recovery"))
    months = Window.partitionBy(*COHORT).orderBy("seasoning_month")
    upto = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    initial = F.first("total_principal", ignorenulls=True).over(months.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    cells = cells.withColumns({"cumulative_charge_off": F.sum("charge_off").over(upto), "cumulative_net": F.sum("net_charge_off").over(upto), "initial": initial})
    amounts = ["charge_off", "recovery", "net_charge_off", "cumulative_charge_off", "cumulative_net"]
    ratios = [F.when(F.col("initial") > 0, F.col(c) / F.col("initial")).alias(name) for c, name in (("cumulative_charge_off", "cgco"), ("cumulative_net", "net_cgco"))]
    return cells.select(*COHORT, "seasoning_month", *[F.round(c, 2).alias(c) for c in amounts], *ratios)


def recovery_curve(panel: DataFrame, recoveries: DataFrame, end: str = "2024-12-31") -> DataFrame:
    """Share of charged-off money recovered by months since charge-off, per band.

    Each age is measured over the loans that have reached it by ``end``, so recent charge-offs don't pull the curve down.
    """
    last = F.lit(end).cast("date")
    m, flagged = "seasoning_month", F.col("charge_off_flag") == 1
    loans = panel.groupBy("loan_id").agg(
        F.min_by(F.when(flagged, F.struct("fico_band", "report_date")), F.when(flagged, F.col(m))).alias("first"), F.sum("charge_off_amount").alias("lost"))
    loans = loans.where("first is not null and lost > 0").select("loan_id", "lost", "first.*").withColumn("reached", month_index(last, F.col("report_date"))).where("reached >= 0")
    since = F.greatest(F.lit(0), month_index(F.col("posted_date"), F.col("report_date")))
    paid = counted(recoveries).where(F.col("posted_date") <= last).join(loans, "loan_id").groupBy("fico_band", since.alias("months_since")).agg(F.sum("amount").alias("recovered"))
    by_age = loans.groupBy("fico_band", "reached").agg(F.count(F.lit(1)).alias("n"), F.sum("lost").alias("lost"))
    # A loan counts at every age up to the one it has reached; here these are sums, not loans.
    ages = by_age.withColumn("months_since", F.explode(F.sequence(F.lit(0), F.col("reached")))).groupBy("fico_band", "months_since").agg(F.sum("n").alias("loans"), F.sum("lost").alias("charge_off"))
    out = ages.join(paid, ["fico_band", "months_since"], "left").withColumn("recovered", F.coalesce("recovered", F.lit(0.0)))
    out = out.withColumn("recovery_rate", F.col("recovered") / F.col("charge_off"))
    upto = Window.partitionBy("fico_band").orderBy("months_since").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = out.withColumn("cumulative_rate", F.sum("recovery_rate").over(upto))
    return out.select("fico_band", F.col("months_since").cast("int").alias("months_since"), "loans", F.round("charge_off", 2).alias("charge_off"), F.round("recovered", 2).alias("recovered"),
                      "recovery_rate", "cumulative_rate", (1 - F.col("cumulative_rate")).alias("loss_share"))
