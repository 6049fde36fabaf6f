"""Loss still to come on the loans that are open today."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloss.functions.curves import curve_value


def open_loans(panel: DataFrame, as_of: str, default_term: int = 120) -> DataFrame:
    """Loans whose last row was reported at ``as_of`` and isn't charged off: band, month on book, term and balance.

    A missing balance is the principal paid down in a straight line over the term.
    """
    kept = ["report_date", "charge_off_flag", "fico_band", "term", "loan_amount", "outstanding_balance"]
    last = panel.groupBy("loan_id").agg(F.max_by(F.struct("seasoning_month", *kept), "seasoning_month").alias("last")).select("loan_id", "last.*")
    rows = last.where((F.col("report_date") == F.lit(as_of).cast("date")) & (F.col("charge_off_flag") == 0))
    rows = rows.withColumn("term", F.coalesce("term", F.lit(default_term)))
    planned = F.when(F.col("term") > F.col("seasoning_month"), F.col("loan_amount") * (1 - F.col("seasoning_month") / F.col("term"))).otherwise(0.0)
    return rows.select("loan_id", "fico_band", "seasoning_month", "term", F.coalesce("outstanding_balance", planned).alias("balance"))


def expected_credit_loss(panel: DataFrame, curves: DataFrame, factors: DataFrame, as_of: str, first_month: int = 6) -> DataFrame:
    """Expected loss over the remaining life of open loans, per stress scenario and band.

    A loan's balance falls in a straight line to 0 at its term.  Each month loses the band's monthly rate of it, nothing before ``first_month``.
    The loss is in proportion to the balance, so loans of one band, age and term are added up first, and only these few sums
    are spread over months.  ``curves`` has one monthly-rate curve per band; a band without one has no expected loss, not a loss of 0.
    """
    month, age, term = F.col("month"), F.col("seasoning_month"), F.col("term")
    alike = open_loans(panel, as_of).groupBy("fico_band", "seasoning_month", "term").agg(F.count(F.lit(1)).alias("loans"), F.sum("balance").alias("balance"))
    # The first month of each sum is the present one, which carries the totals.
    ahead = alike.join(curves, "fico_band", "left").withColumn("month", F.explode(F.sequence(age, F.greatest(age, term))))
    rate = F.when((month > age) & (month >= first_month), curve_value(F.col("model"), month, F.col("alpha"), F.col("beta"), F.col("gamma"))).otherwise(0.0)
    bands = ahead.groupBy("fico_band").agg(
        F.sum(F.when(month == age, F.col("loans"))).alias("open_loans"), F.sum(F.when(month == age, F.col("balance"))).alias("balance"),
        F.when(F.max("model").isNotNull(), F.sum(rate * F.col("balance") * (term - month) / F.greatest(F.lit(1), term - age))).alias("loss"))
    # Both sides are tiny: score bands and scenarios.
    out = bands.crossJoin(factors.select("scenario", "factor")).withColumn("expected_loss", F.col("loss") * F.col("factor"))
    return out.select("scenario", "fico_band", "open_loans", "balance", "expected_loss",
                      F.when(F.col("balance") > 0, F.col("expected_loss") / F.col("balance")).alias("loss_rate"))
