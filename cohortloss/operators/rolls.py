"""How loans move between current, late, charged off and gone."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloss.functions.dates import month_range, plus_months

STATES = ["current", "30-59", "60-89", "90+", "charged_off", "left"]


def _date(day: str) -> Column:
    return F.lit(day).cast("date")


def loan_states(panel: DataFrame, delinquencies: DataFrame) -> DataFrame:
    """Every panel row's state, by its charge-off flag or else by the most days past due reported for that month."""
    late = delinquencies.groupBy("loan_id", "report_date").agg(F.max("days_past_due").alias("days"))
    # One map per loan, so that the panel keeps its distribution by loan.
    late = late.groupBy("loan_id").agg(F.map_from_entries(F.collect_list(F.struct("report_date", "days"))).alias("late"))
    days = F.coalesce(F.try_element_at("late", F.col("report_date")), F.lit(0))
    state = (F.when(F.col("charge_off_flag") == 1, "charged_off").when(days < 30, "current").when(days < 60, "30-59")
             .when(days < 90, "60-89").otherwise("90+"))
    rows = panel.select("loan_id", "fico_band", "seasoning_month", "report_date", "charge_off_flag").join(late, "loan_id", "left")
    return rows.select("loan_id", "fico_band", "seasoning_month", "report_date", state.alias("state"))


def roll_rates(states: DataFrame, as_of: str) -> DataFrame:
    """Transitions from one month to the next per band, with their share of all that start in the same state.

    A loan without later rows has left, unless its last row is of ``as_of`` or later.  Where only the next month is missing, no
    transition is counted.
    """
    after = F.lead(F.struct("seasoning_month", "state")).over(Window.partitionBy("loan_id").orderBy("seasoning_month"))
    rows = states.withColumn("after", after).where("state != 'charged_off'")
    to = (F.when(F.col("after.seasoning_month") == F.col("seasoning_month") + 1, F.col("after.state"))
          .when(F.col("after").isNull() & (F.col("report_date") < _date(as_of)), "left"))
    moves = rows.select("fico_band", F.col("state").alias("from_state"), to.alias("to_state")).where("to_state is not null")
    counts = moves.groupBy("fico_band", "from_state", "to_state").agg(F.count(F.lit(1)).alias("loans"))
    return counts.withColumn("roll_rate", F.col("loans") / F.sum("loans").over(Window.partitionBy("fico_band", "from_state")))


def _project(pdf: pd.DataFrame, months: int) -> pd.DataFrame:
    """Expected loans per state after each month for one band; states without rates keep their loans."""
    at = {s: k for k, s in enumerate(STATES)}
    rates, loans = np.eye(len(STATES)), np.zeros(len(STATES))
    moves = pdf[pdf["to_state"].notna()]
    for state in moves["from_state"].unique():
        rates[at[state]] = 0.0
    for row in moves.itertuples():
        rates[at[row.from_state], at[row.to_state]] = row.value
    for row in pdf[pdf["to_state"].isna()].itertuples():
        loans[at[row.from_state]] = row.value
    rows = []
    for k in range(1, months + 1):
        loans = loans @ rates
        rows += [(pdf["fico_band"].iloc[0], k, s, loans[at[s]]) for s in STATES]
    return pd.DataFrame(rows, columns=["fico_band", "month", "state", "projected_loans"])


def roll_rate_forecast(states: DataFrame, start: str, months: int = 12) -> DataFrame:
    """Loans per state in each month after ``start``, projected by the roll rates known then, beside what happened.

    A charge-off is final.  A month without a row counts as the state before it while later rows follow, and as left otherwise.
    """
    seen = states.where(F.col("report_date") <= _date(start))
    begin = states.where(F.col("report_date") == _date(start)).groupBy("loan_id").agg(
        *[F.max_by(c, "seasoning_month").alias(name) for c, name in (("fico_band", "band"), ("state", "from_state"))]).where("from_state != 'charged_off'")
    # Each row holds from its month to the loan's next row; the last one holds for its month alone.
    order = Window.partitionBy("loan_id").orderBy("report_date", "seasoning_month")
    own = states.where(F.col("report_date") >= _date(start)).join(begin.select("loan_id", "band"), "loan_id")
    own = own.withColumn("over", F.max(F.col("state") == "charged_off").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    own = own.where(~F.coalesce("over", F.lit(False))).withColumn("next", F.lead("report_date").over(order))

    def number(day: Column) -> Column:
        return F.months_between(day, _date(start)).cast("int")

    first, last = F.greatest(F.lit(1), number(F.col("report_date"))), F.lit(months)
    held = F.when(F.col("state") == "charged_off", last).when(F.col("next").isNotNull(), F.least(last, number(F.col("next")) - 1)).otherwise(F.least(last, number(F.col("report_date"))))
    gone = F.when((F.col("state") != "charged_off") & F.col("next").isNull(), last).otherwise(0)

    def spell(begins: Column, ends: Column, state: Column) -> Column:
        return F.transform(month_range(begins, ends), lambda m: F.struct(m.alias("month"), state.alias("state")))

    left = spell(F.greatest(F.lit(1), number(F.col("report_date")) + 1), gone, F.lit("left"))
    spells = own.select("band", F.explode(F.concat(spell(first, held, F.col("state")), left)).alias("s"))
    actual = spells.groupBy(F.col("band").alias("fico_band"), "s.month", "s.state").agg(F.count(F.lit(1)).alias("actual_loans"))
    counts = begin.groupBy(F.col("band").alias("fico_band"), "from_state").agg(F.count(F.lit(1)).cast("double").alias("value"))
    rates = roll_rates(seen, start).select("fico_band", "from_state", "to_state", F.col("roll_rate").alias("value"))
    rates = rates.join(counts.select("fico_band").distinct(), "fico_band", "left_semi")
    both = rates.unionByName(counts.withColumn("to_state", F.lit(None).cast("string")))
    projected = both.groupBy("fico_band").applyInPandas(lambda pdf: _project(pdf, months), "fico_band string, month int, state string, projected_loans double")
    out = projected.join(actual, ["fico_band", "month", "state"], "left")
    return out.select("fico_band", plus_months(_date(start), F.col("month")).alias("report_date"), "state", "projected_loans", F.coalesce("actual_loans", F.lit(0)).alias("actual_loans"))
