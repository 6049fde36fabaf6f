"""Tables for watching a book: finer triangles, cohorts against their peers, survival, stressed mixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloss.functions.bands import band_of
from cohortloss.functions.curves import weibull_cdf
from cohortloss.functions.dates import month_index, month_range, month_start
from cohortloss.operators.curves import cumulative_weibull


def _running(keys: list[str], order: str = "seasoning_month") -> Window:
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _ratio(num, den):
    return F.when(den > 0, num / den)


def cohort_triangle(rows: DataFrame, cohort: list[str]) -> DataFrame:
    """Loan counts, sums, monthly rate, running loss and CGCO per cohort and month, for any cohort columns."""
    cells = rows.groupBy(*cohort, "seasoning_month").agg(
        F.count(F.lit(1)).alias("loan_count"), F.sum("loan_amount").alias("total_principal"),
        F.coalesce(F.sum("outstanding_balance"), F.lit(0.0)).alias("total_balance"),
        F.coalesce(F.sum("charge_off_amount"), F.lit(0.0)).alias("total_charge_off"))
    cells = cells.withColumns({"cumulative_charge_off": F.sum("total_charge_off").over(_running(cohort)),
                               "_initial": F.first("total_principal").over(_running(cohort))})
    return cells.select(
        *cohort, F.col("seasoning_month").cast("int").alias("seasoning_month"), "loan_count", "total_principal", "total_balance",
        "total_charge_off", _ratio(F.col("total_charge_off"), F.col("total_balance")).alias("charge_off_rate"),
        "cumulative_charge_off", _ratio(F.col("cumulative_charge_off"), F.col("_initial")).alias("cgco"))


def segment_triangle(panel: DataFrame) -> DataFrame:
    """The triangle per product and band, also over all principal ever originated.

    Loans first seen after month 0 are missing from the first month's principal, which overstates CGCO.
    ``originated_principal`` counts each loan of the cohort once, whenever it appears.
    """
    cohort = ["vintage_date", "product", "fico_band"]
    loans = panel.groupBy(*cohort, "loan_id").agg(F.min_by("loan_amount", "seasoning_month").alias("loan_amount"))
    originated = loans.groupBy(*cohort).agg(F.sum("loan_amount").alias("originated_principal"))
    # One row per origination month, product and band.
    out = cohort_triangle(panel, cohort).join(F.broadcast(originated), cohort)
    return out.withColumn("cgco_originated", _ratio(F.col("cumulative_charge_off"), F.col("originated_principal")))


def loan_book_triangle(book_panel: DataFrame) -> DataFrame:
    """The triangle of a loan book expanded to months, by month of origination and score band."""
    rows = book_panel.withColumns({"vintage_date": month_start(F.col("vintage_date")), "fico_band": band_of(F.col("fico_score"))})
    return cohort_triangle(rows, ["vintage_date", "fico_band"])


def vintage_watch(triangle: DataFrame) -> DataFrame:
    """Each cohort's loss to date against what earlier vintages of its band had lost at the same age.

    Peers come from running sums over vintages per band and month, so no pairs of cohorts are formed.
    """
    earlier = Window.partitionBy("fico_band", "seasoning_month").orderBy("vintage_date").rowsBetween(Window.unboundedPreceding, -1)
    cells = triangle.select("vintage_date", "fico_band", "seasoning_month", "cgco",
                            F.count("cgco").over(earlier).alias("peer_count"), F.avg("cgco").over(earlier).alias("peer_cgco"))
    last = Window.partitionBy("vintage_date", "fico_band")
    newest = cells.withColumn("last_month", F.max("seasoning_month").over(last)).where("seasoning_month = last_month")
    return newest.select("vintage_date", "fico_band", F.col("last_month").cast("int").alias("last_month"), "cgco", "peer_count", "peer_cgco",
                         _ratio(F.col("cgco"), F.col("peer_cgco")).alias("relative_loss"))


def _age(end, start):
    """Months from start to end, at least 0; null if either date is."""
    months = month_index(end, start)
    return F.when(months.isNotNull(), F.greatest(F.lit(0), months))


def _share_left(hazard, upto: Window):
    """Running product of 1 - hazard; a hazard of 1 ends it at zero."""
    return F.when(F.max(hazard).over(upto) >= 1, 0.0).otherwise(F.exp(F.sum(F.log(F.when(hazard < 1, 1 - hazard))).over(upto)))


def default_survival(book: DataFrame) -> DataFrame:
    """Kaplan-Meier share of loans not yet charged off, per band and month with a default."""
    end = F.coalesce("charge_off_date", "max_report_date")
    ended = book.select(band_of(F.col("fico_score")).alias("fico_band"), F.col("charge_off_date").isNotNull().alias("lost"), _age(end, F.col("vintage_date")).alias("month"))
    months = ended.where("month is not null").groupBy("fico_band", "month").agg(F.count(F.lit(1)).alias("_ended"), F.count_if("lost").alias("defaults"))
    onward = Window.partitionBy("fico_band").orderBy("month").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = months.withColumn("at_risk", F.sum("_ended").over(onward)).where("defaults > 0").withColumn("hazard", F.col("defaults") / F.col("at_risk"))
    return rows.select("fico_band", F.col("month").cast("int").alias("month"), "at_risk", "defaults", "hazard",
                       _share_left(F.col("hazard"), _running(["fico_band"], "month")).alias("survival"))


def default_prepayment_shares(book: DataFrame, as_of: str) -> DataFrame:
    """Shares of loans defaulted, prepaid, repaid at maturity and still open by age, per band.

    Defaults and repayments compete: a loan that ends one way can't end the other.  A loan last reported before ``as_of`` without a charge-off
    was repaid, early if its term wasn't over.  Loans still open leave the count at the age they have reached.
    """
    lost = F.col("charge_off_date").isNotNull()
    month = _age(F.coalesce("charge_off_date", "max_report_date"), F.col("vintage_date"))
    repaid = ~lost & (F.col("max_report_date") < F.lit(as_of).cast("date"))
    loans = book.select(band_of(F.col("fico_score")).alias("fico_band"), month.alias("month"), lost.alias("lost"), repaid.alias("repaid"), "term").where("month is not null")
    early = F.col("month") < F.col("term")
    ends = {"defaults": F.col("lost"), "prepaid": F.col("repaid") & early, "matured": F.col("repaid") & ~early}
    months = loans.groupBy("fico_band", "month").agg(F.count(F.lit(1)).alias("_all"), *[F.count_if(c).alias(name) for name, c in ends.items()])
    onward = Window.partitionBy("fico_band").orderBy("month").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = months.withColumn("at_risk", F.sum("_all").over(onward)).withColumn("_ended", F.col("defaults") + F.col("prepaid") + F.col("matured")).where("_ended > 0")
    upto = _running(["fico_band"], "month")
    rows = rows.withColumn("_hazard", F.col("_ended") / F.col("at_risk")).withColumn("open_share", _share_left(F.col("_hazard"), upto))
    before = F.lag("open_share", 1, 1.0).over(Window.partitionBy("fico_band").orderBy("month"))
    rows = rows.withColumn("_before", before)
    shares = [F.sum(F.col(name) / F.col("at_risk") * F.col("_before")).over(upto).alias(share)
              for name, share in (("defaults", "default_share"), ("prepaid", "prepaid_share"), ("matured", "matured_share"))]
    return rows.select("fico_band", F.col("month").cast("int").alias("month"), "at_risk", *ends, "open_share", *shares)


def mix_stress_schedule(mixes: DataFrame, factors: DataFrame, library: DataFrame, months: int = 60) -> DataFrame:
    """Monthly and running loss of every band mix under every stress factor; all three inputs are parameter tables."""
    def at(m):
        return F.col("alpha") * weibull_cdf(m.cast("double"), F.col("beta"), F.col("gamma"))

    curves = cumulative_weibull(library).withColumn("month", F.explode(month_range(F.lit(1), F.lit(months))))
    steps = curves.select("fico_band", "month", (at(F.col("month")) - at(F.col("month") - 1)).alias("step"))
    lost = mixes.join(steps, "fico_band").groupBy("scenario", "month").agg(F.sum(F.col("weight") * F.col("step")).alias("loss"))
    grid = mixes.select("scenario").distinct().withColumn("month", F.explode(month_range(F.lit(1), F.lit(months))))
    base = grid.join(lost, ["scenario", "month"], "left").select(F.col("scenario").alias("mix"), "month", F.coalesce("loss", F.lit(0.0)).alias("loss"))
    out = base.crossJoin(factors.select(F.col("scenario").alias("stress"), "factor"))
    out = out.withColumn("monthly_loss", F.col("factor") * F.col("loss"))
    return out.select("mix", "stress", F.col("month").cast("int").alias("month"), "monthly_loss",
                      F.sum("monthly_loss").over(_running(["mix", "stress"], "month")).alias("cum_loss"))


def r_squared_matrix(library: DataFrame) -> DataFrame:
    """R² of each curve family per segment and target, null where the fit is missing or failed."""
    families = ("weibull", "lognormal", "gompertz", "linear")
    return library.groupBy("segment", "target").agg(*[
        F.max(F.when((F.col("model") == m) & (F.col("status") == "ok"), F.col("r_squared"))).alias(m) for m in families])
