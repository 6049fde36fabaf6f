"""Panel preparation: gap filling, completion of charged-off loans, deferral
of early charge-offs and calendar age.

Every step keeps one row per loan and month and never changes a loan's total
charge-off.  Missing months are found and added within one row per loan, so
the panel is read and shuffled once; everything is keyed by loan id, so no
cohort, however large, lands in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloss.functions.dates import month_index, plus_months

OUT_COLUMNS = [
    "loan_id", "seasoning_month", "vintage_date", "report_date", "fico_score", "loan_amount",
    "charge_off_flag", "charge_off_amount", "outstanding_balance",
]

DEFAULT_TERM = 120
DEFERRAL_MONTH = 6


def _loan_attrs(panel: DataFrame, columns: list[str]) -> list:
    return [F.min_by(c, "seasoning_month").alias(c) for c in columns]


def _loans(panel: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """One row per loan with its rows as an array, ``first`` (its earliest row) and ``months``.

    A loan has at most a few hundred months, so the array stays small.
    """
    filled = F.coalesce(F.col("is_filled"), F.lit(False)) if "is_filled" in panel.columns else F.lit(False)
    term = F.col("term") if "term" in panel.columns else F.lit(None)
    names = [c for c in OUT_COLUMNS if c not in ("loan_id", "seasoning_month")]
    row = F.struct(F.col("seasoning_month").cast("int").alias("seasoning_month"), *names, filled.alias("is_filled"),
                   *[k for k in keep if k not in names], *([] if "term" in keep else [term.cast("int").alias("term")]))
    loans = panel.groupBy("loan_id").agg(F.collect_list(row).alias("rows"))
    first = F.reduce("rows", F.get("rows", F.lit(0)), lambda a, b: F.when(b["seasoning_month"] < a["seasoning_month"], b).otherwise(a))
    return loans.withColumns({"first": first, "months": F.transform("rows", lambda r: r["seasoning_month"])})


def _with_missing(loans: DataFrame, since: Column, until: Column, keep: tuple[str, ...], values: Callable[[Column], dict]) -> DataFrame:
    """The loans' rows and one for each month between ``since`` and ``until`` that a loan lacks."""
    fields = loans.schema["rows"].dataType.elementType.fields

    def filler(m: Column) -> Column:
        new = {"seasoning_month": m, "vintage_date": F.col("first.vintage_date"),
               "report_date": plus_months(F.col("first.vintage_date"), m), "charge_off_amount": F.lit(0.0),
               "is_filled": F.lit(True), **values(m)}
        return F.struct(*[new.get(f.name, F.col(f"first.{f.name}")).cast(f.dataType).alias(f.name) for f in fields])

    missing = F.when(since <= until, F.array_except(F.sequence(since, until), "months"))
    rows = F.concat("rows", F.transform(F.coalesce(missing, F.array().cast("array<int>")), filler))
    return loans.select("loan_id", F.explode(rows).alias("r")).select("loan_id", "r.*").select(*OUT_COLUMNS, "is_filled", *keep)


def fill_month_gaps(panel: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Give each loan one row for every month 0..its last month; fillers have no loss.

    ``keep`` names extra columns copied onto fillers from the loan's earliest row.
    """
    return _with_missing(_loans(panel, keep), F.lit(0), F.array_max("months"), keep, lambda m: {
        "charge_off_flag": F.lit(0), "outstanding_balance": F.lit(None)})


def complete_charged_off(panel: DataFrame, keep: tuple[str, ...] = (), through: str = "cohort") -> DataFrame:
    """Add every missing month from each loan's first month to its cohort's last month, or with ``through="term"`` to the end of its term.

    The cohort is (vintage_date, fico_band) of the loan's earliest row.  Added
    rows carry no loss; at or after the loan's first flagged month they are
    flagged with zero balance, before it they amortise straight-line over the
    term (120 months when unknown).  ``keep`` names extra columns copied onto
    added rows from the loan's earliest row.  A completed panel comes back
    unchanged, with or without its bands.
    """
    if through not in ("cohort", "term"):
        raise ValueError(f"through must be 'cohort' or 'term', not {through!r}")
    m = "seasoning_month"
    loans = _loans(panel, keep if "fico_band" in keep or "fico_band" not in panel.columns else (*keep, "fico_band"))
    if through == "term":
        loans = loans.withColumn("_last", F.coalesce(F.col("first.term"), F.lit(DEFAULT_TERM)))
    elif "fico_band" in panel.columns:
        # One row per origination month and band, whatever the number of loans.  Rows added by an earlier step don't count as observed.
        observed = F.when(~F.coalesce(F.col("is_filled"), F.lit(False)), F.col(m)) if "is_filled" in panel.columns else F.col(m)
        last = panel.groupBy("vintage_date", "fico_band").agg(F.max(observed).cast("int").alias("_last"))
        loans = loans.join(F.broadcast(last), (F.col("first.vintage_date") == last["vintage_date"])
                           & (F.col("first.fico_band") == last["fico_band"]), "left").drop("vintage_date", "fico_band")
    elif "is_filled" in panel.columns:  # completed before: each loan reaches its cohort's last month
        loans = loans.withColumn("_last", F.array_max("months"))
    else:
        raise ValueError("loan panel is missing required columns: fico_band")
    flagged = F.array_min(F.transform(F.filter("rows", lambda r: r["charge_off_flag"] == 1), lambda r: r[m]))
    term = F.coalesce(F.col("first.term"), F.lit(DEFAULT_TERM)).cast("double")
    loans = loans.withColumns({"_flagged": flagged, "_term": term})

    def values(month: Column) -> dict[str, Column]:
        after = F.coalesce(month >= F.col("_flagged"), F.lit(False))
        balance = F.greatest(F.lit(0.0), F.col("first.loan_amount") * (F.lit(1.0) - month / F.col("_term")))
        return {"charge_off_flag": after.cast("int"), "outstanding_balance": F.when(after, F.lit(0.0)).otherwise(balance)}

    return _with_missing(loans, F.array_min("months"), F.col("_last"), keep, values)


def defer_early_charge_offs(panel: DataFrame, month: int = DEFERRAL_MONTH,
                            keep: tuple[str, ...] = ()) -> DataFrame:
    """Book charge-offs of loans that default before ``month`` in ``month``.

    Rows before ``month`` of such a loan lose their flag and amount; its
    ``month`` row is flagged and receives the moved amount, and is created
    (zero balance) when absent.  An ``is_filled`` input column is kept, and a
    created row is marked filled.
    """
    m = F.col("seasoning_month")
    has_filled = "is_filled" in panel.columns
    w = Window.partitionBy("loan_id")
    df = panel.withColumns({
        "_flagged": F.min(F.when(F.col("charge_off_flag") == 1, m)).over(w),
        "_early": F.coalesce(F.sum(F.when(m < month, F.col("charge_off_amount"))).over(w), F.lit(0.0)),
    })
    hit = F.col("_flagged") < month
    moved = df.withColumns({
        "charge_off_flag": F.when(hit & (m < month), F.lit(0)).when(hit & (m == month), F.lit(1))
        .otherwise(F.col("charge_off_flag")),
        "charge_off_amount": F.when(hit & (m < month), F.lit(0.0))
        .when(hit & (m == month), F.col("charge_off_amount") + F.col("_early"))
        .otherwise(F.col("charge_off_amount")),
    })
    cols = OUT_COLUMNS + (["is_filled"] if has_filled else []) + [k for k in keep if k not in OUT_COLUMNS]
    attrs = ["vintage_date", "fico_score", "loan_amount", *[k for k in keep if k not in OUT_COLUMNS]]
    missing = df.filter(hit).groupBy("loan_id").agg(
        F.max((m == month).cast("int")).alias("_has"), F.first("_early").alias("_early"),
        *[F.min_by(c, "seasoning_month").alias(c) for c in attrs]).filter(F.col("_has") == 0)
    created = missing.select(
        "loan_id", F.lit(month).alias("seasoning_month"), "vintage_date",
        plus_months(F.col("vintage_date"), month).alias("report_date"), "fico_score", "loan_amount",
        F.lit(1).alias("charge_off_flag"), F.col("_early").alias("charge_off_amount"),
        F.lit(0.0).alias("outstanding_balance"),
        *([F.lit(True).alias("is_filled")] if has_filled else []),
        *[k for k in keep if k not in OUT_COLUMNS])
    return moved.select(*cols).unionByName(created.select(*cols))


def prepare_panel(panel: DataFrame) -> DataFrame:
    """Complete charged-off loans, defer early charge-offs, then add calendar age.

    Each step leaves its own result unchanged, so preparing a prepared panel changes nothing.
    """
    keep = ("fico_band", "risk_grade")
    done = complete_charged_off(panel, keep=keep)
    deferred = defer_early_charge_offs(done, keep=keep)
    age = month_index(F.col("report_date"), F.col("vintage_date"))
    return deferred.withColumn("vintage_age_months", age.cast("int")).select(
        *OUT_COLUMNS, "is_filled", "vintage_age_months", "fico_band", "risk_grade")


def panel_to_loans(panel: DataFrame) -> DataFrame:
    """One row per loan: origination attributes, last report date, first charge-off date, total loss."""
    m = "seasoning_month"
    flagged = F.col("charge_off_flag") == 1
    return panel.groupBy("loan_id").agg(
        *_loan_attrs(panel, ["vintage_date", "loan_amount", "fico_score", "term"]),
        F.max("report_date").alias("max_report_date"),
        F.min_by(F.col("report_date"), F.when(flagged, F.col(m))).alias("charge_off_date"),
        F.sum("charge_off_amount").alias("charge_off_amount"))
