"""Figures that explain why reports on one book differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloss.functions.dates import plus_months
from cohortloss.operators.triangle import COHORT


def cgco_reconciliation(panel: DataFrame) -> DataFrame:
    """Lifetime loss ratios and default counts per cohort under each definition in use.

    Loss is divided by the principal of the cohort's first month, of every loan once, and of all its loan-months.  Defaults are
    counted as loans and as flagged rows, which count a loan again for each month that keeps the flag.
    """
    m = "seasoning_month"
    loans = panel.groupBy(*COHORT, "loan_id").agg(
        F.min(m).alias("first"), F.min_by("loan_amount", m).alias("principal"), F.sum("loan_amount").alias("all_principal"),
        F.sum("charge_off_amount").alias("charge_off"), F.count_if(F.col("charge_off_flag") == 1).alias("flags"))
    # Loans by the month in which they are first seen; those of the earliest one make up the first month.
    starts = loans.groupBy(*COHORT, "first").agg(
        *[F.sum(c).alias(c) for c in ("principal", "all_principal", "charge_off", "flags")], F.count_if(F.col("flags") > 0).alias("defaults"))
    out = starts.groupBy(*COHORT).agg(
        F.coalesce(F.sum("charge_off"), F.lit(0.0)).alias("charge_off"), F.min_by("principal", "first").alias("first_month_principal"),
        F.sum("principal").alias("originated_principal"), F.sum("all_principal").alias("loan_month_principal"),
        F.sum("defaults").alias("default_loans"), F.sum("flags").alias("flag_rows"))
    ratio = {new: F.col("charge_off") / F.col(base) for new, base in (
        ("cgco_first_month", "first_month_principal"), ("cgco_originated", "originated_principal"), ("cgco_loan_months", "loan_month_principal"))}
    return out.withColumns(ratio).select(*COHORT, "charge_off", "first_month_principal", "originated_principal", "loan_month_principal",
                                         *ratio, "default_loans", "flag_rows")


def balance_rollforward(panel: DataFrame) -> DataFrame:
    """How each band's balance goes from one month to the next: boarded, charged off, departed, repaid.

    A loan counts in the band of its first row, from its first to its last report.  A charged-off row has no balance; a missing balance is the
    loan's latest earlier one, or its principal.  Each row is reduced to its change of balance, so that months without a row need none.
    """
    order = Window.partitionBy("loan_id").orderBy("report_date", "seasoning_month")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.when(F.col("charge_off_flag") == 1, 0.0).otherwise(F.coalesce(F.last("outstanding_balance", ignorenulls=True).over(upto), "loan_amount"))
    rows = panel.select("report_date", F.first("fico_band").over(upto).alias("fico_band"), "charge_off_amount", balance.alias("balance"), "loan_id", "seasoning_month")
    rows = rows.withColumns({"before": F.lag("balance").over(order), "is_last": F.lead("report_date").over(order).isNull()})
    is_first = F.col("before").isNull()
    none = F.lit(0.0)
    here = F.struct("report_date", (F.col("balance") - F.coalesce("before", none)).alias("change"), F.when(is_first, F.col("balance") + F.col("charge_off_amount")).otherwise(none).alias("boarded"),
                    F.col("charge_off_amount").alias("charge_off"), none.alias("departed"))
    gone = F.struct(plus_months(F.col("report_date"), 1).alias("report_date"), (-F.col("balance")).alias("change"), none.alias("boarded"), none.alias("charge_off"), F.col("balance").alias("departed"))
    moves = rows.select("fico_band", F.explode(F.array_compact(F.array(here, F.when(F.col("is_last"), gone)))).alias("m")).select("fico_band", "m.*")
    sums = moves.groupBy("fico_band", "report_date").agg(*[F.sum(c).alias(c) for c in ("change", "boarded", "charge_off", "departed")])
    # The month after a band's last report only sees its loans go.
    ends = sums.groupBy("fico_band").agg(F.min("report_date").alias("first"), plus_months(F.max("report_date"), -1).alias("last"))
    months = ends.select("fico_band", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("report_date"))
    out = months.join(sums, ["fico_band", "report_date"], "left").fillna(0.0)
    run = Window.partitionBy("fico_band").orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = out.withColumn("closing_balance", F.sum("change").over(run)).withColumn("opening_balance", F.col("closing_balance") - F.col("change"))
    out = out.withColumn("repaid", F.col("boarded") - F.col("charge_off") - F.col("departed") - F.col("change"))
    # Adding 0 turns a negative zero into a plain one.
    return out.select("fico_band", "report_date", *[(F.round(c, 2) + 0.0).alias(c) for c in ("opening_balance", "boarded", "charge_off", "departed", "repaid", "closing_balance")])
