"""Loss measures from the one-row-per-loan table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloss.functions.dates import month_index, month_range, plus_months


def loans_to_panel(book: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Expand each loan to monthly rows 0..its last report month with straight-line amortisation.

    A loan is flagged from its charge-off month on, books its loss in that
    month and has zero balance from then.  ``keep`` names further columns to copy.
    """
    m = F.col("seasoning_month")
    last = month_index(F.col("max_report_date"), F.col("vintage_date"))
    # greatest() skips nulls, so a loan without a charge-off has to be told apart first.
    k = F.when(F.col("charge_off_date").isNotNull(),
               F.greatest(F.lit(0), month_index(F.col("charge_off_date"), F.col("vintage_date"))))
    rows = book.withColumn("_k", k).withColumn("seasoning_month", F.explode(month_range(F.lit(0), last)))
    charged = F.col("_k").isNotNull() & (m >= F.col("_k"))
    balance = F.greatest(F.lit(0.0), F.col("loan_amount") * (F.lit(1.0) - m / F.col("term").cast("double")))
    return rows.select(
        "loan_id", m.cast("int").alias("seasoning_month"),
        plus_months(F.col("vintage_date"), m).alias("report_date"), "vintage_date", "loan_amount",
        F.when(charged, F.lit(1)).otherwise(F.lit(0)).alias("charge_off_flag"),
        F.when(F.col("_k").isNotNull() & (m == F.col("_k")), F.coalesce(F.col("charge_off_amount"), F.lit(0.0)))
        .otherwise(F.lit(0.0)).alias("charge_off_amount"),
        F.when(charged, F.lit(0.0)).otherwise(balance).alias("outstanding_balance"), *keep)


def loan_cgco_curve(book: DataFrame, group: str = "product", horizon: int = 60) -> DataFrame:
    """Cumulative charge-offs over principal at each month after the group's first origination.

    Each loss lands in the first month m (1..horizon) whose cutoff, the anchor
    plus m calendar months, is on or after its date; monthly sums then run
    cumulatively.  The book is read once: it is reduced to one row per group
    and charge-off date, and every later step runs on that table (days x
    groups rows) in a single chain, so no branch goes back to the loans.
    """
    per_day = book.groupBy(group, "charge_off_date").agg(
        F.min("vintage_date").alias("_first"), F.sum("loan_amount").alias("_principal"),
        F.sum(F.coalesce(F.col("charge_off_amount"), F.lit(0.0))).alias("_loss"))
    whole = Window.partitionBy(group)
    df = per_day.withColumns({"_anchor": F.min("_first").over(whole), "principal": F.sum("_principal").over(whole)})
    k = month_index(F.col("charge_off_date"), F.col("_anchor"))
    bucket = F.greatest(F.lit(1), F.when(F.col("charge_off_date") <= plus_months(F.col("_anchor"), k), k)
                        .otherwise(k + 1)).cast("int")
    # Loans without a charge-off, and losses past the horizon, only carry their group's principal.
    in_range = F.col("charge_off_date").isNotNull() & (bucket <= horizon)
    per_month = df.withColumn("month", F.when(in_range, bucket)).groupBy(group, "month").agg(
        F.first("principal").alias("principal"), F.sum("_loss").alias("_loss"))
    # At most ``horizon`` entries per group.
    entry = F.when(F.col("month").isNotNull(), F.struct("month", "_loss"))
    per_group = per_month.groupBy(group).agg(
        F.first("principal").alias("principal"), F.map_from_entries(F.collect_list(entry)).alias("_losses"))
    grid = per_group.withColumn("month", F.explode(month_range(F.lit(1), F.lit(horizon))))
    grid = grid.withColumn("month", F.col("month").cast("int"))
    run = Window.partitionBy(group).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    loss = F.coalesce(F.element_at(F.col("_losses"), F.col("month")), F.lit(0.0))
    out = grid.select(group, "month", "principal", F.sum(loss).over(run).alias("cum_charge_off"))
    return out.withColumn("cgco", F.when(F.col("principal") > 0, F.col("cum_charge_off") / F.col("principal")))


def loan_final_cgco(book: DataFrame, group: str = "product", total_label: str = "ALL") -> DataFrame:
    """Lifetime charge-offs over principal per group value and for the whole book."""
    out = book.rollup(group).agg(
        F.sum("loan_amount").alias("principal"),
        F.sum(F.coalesce(F.col("charge_off_amount"), F.lit(0.0))).alias("charge_off"),
        F.grouping_id().alias("_total"))
    return out.select(
        F.when(F.col("_total") == 1, F.lit(total_label)).otherwise(F.col(group)).alias(group),
        "principal", "charge_off",
        F.when(F.col("principal") > 0, F.col("charge_off") / F.col("principal")).alias("cgco"))
