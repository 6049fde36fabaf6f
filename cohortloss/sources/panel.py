"""The monthly loan panel: validation, cleaning and the clean-panel table.

A raw servicing tape has one row per loan and report month, but arrives dirty:
unusable ids, out-of-range values, NaN balances, exact repeats and re-sent rows.
``clean_panel`` turns it into one trusted row per loan and month:

1. rows whose id is null or, trimmed, '', 'nan' or 'None' are dropped
   (kept ids stay untrimmed);
2. rows breaking a validation rule are quarantined;
3. of the remaining rows sharing loan and month, the one received last wins;
4. NaN amounts become null; a missing band or grade is derived from the score.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloss.functions.bands import band_of, grade_of
from cohortloss.sources.tables import current_version, new_version, require_columns

REQUIRED_COLUMNS = [
    "loan_id", "vintage_date", "report_date", "seasoning_month",
    "fico_score", "loan_amount", "charge_off_flag", "charge_off_amount",
]

PANEL_COLUMNS = [
    "loan_id", "vintage_date", "report_date", "seasoning_month", "fico_score",
    "loan_amount", "charge_off_flag", "charge_off_amount", "outstanding_balance",
    "interest_rate", "term", "fico_band", "risk_grade", "product", "received_at",
]

_DOUBLE_COLUMNS = ["loan_amount", "charge_off_amount", "outstanding_balance", "interest_rate"]

# Ids that servicers send for "no id", compared after trimming.
PLACEHOLDER_IDS = ["", "nan", "None"]


def bad_id(loan_id: Column) -> Column:
    """True when an id is null or, trimmed, one of the placeholder values."""
    return loan_id.isNull() | F.trim(loan_id).isin(PLACEHOLDER_IDS)


def nan_to_null(df: DataFrame, columns: list[str] = _DOUBLE_COLUMNS) -> DataFrame:
    """Replace NaN by null in the given floating-point columns that exist."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in present})


def rule_checks() -> list[tuple[str, Column]]:
    """Validation rules as (name, breaks) pairs; a null field breaks only 'missing_field'."""
    c = F.col
    return [
        ("bad_id", bad_id(c("loan_id"))),
        ("missing_field", c("vintage_date").isNull() | c("fico_score").isNull() | c("loan_amount").isNull()),
        ("score_range", F.coalesce(~c("fico_score").between(300, 850), F.lit(False))),
        ("flag_value", F.coalesce(~c("charge_off_flag").isin(0, 1), F.lit(False))),
        ("negative_month", F.coalesce(c("seasoning_month") < 0, F.lit(False))),
        ("principal_not_positive", F.coalesce(c("loan_amount") <= 0, F.lit(False))),
        ("negative_charge_off", F.coalesce(c("charge_off_amount") < 0, F.lit(False))),
    ]


def with_reject_reason(df: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the comma-joined names of broken rules, null if none."""
    names = [F.when(cond, F.lit(name)) for name, cond in rule_checks()]
    reason = F.concat_ws(",", *names)
    return df.withColumn("reject_reason", F.when(reason != "", reason))


def rule_violation_counts(raw: DataFrame) -> DataFrame:
    """One row per rule with the number of raw rows breaking it (repeats counted)."""
    df = nan_to_null(raw)
    counts = df.agg(*[F.count_if(cond).alias(name) for name, cond in rule_checks()])
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in rule_checks())
    return counts.selectExpr(f"stack({len(rule_checks())}, {stack}) as (rule, violations)")


def offending_values(raw: DataFrame) -> DataFrame:
    """Every distinct value that breaks a rule, with the number of rows that carry it."""
    columns = {"score_range": "fico_score", "flag_value": "charge_off_flag", "negative_month": "seasoning_month",
               "principal_not_positive": "loan_amount", "negative_charge_off": "charge_off_amount"}
    broken = F.array(*[F.when(cond, F.struct(F.lit(name).alias("rule"), F.col(columns[name]).cast("double").alias("value")))
                       for name, cond in rule_checks() if name in columns])
    rows = nan_to_null(raw).select(F.explode(F.array_compact(broken)).alias("b"))
    return rows.groupBy("b.rule", "b.value").agg(F.count(F.lit(1)).alias("row_count"))


def require_valid(raw: DataFrame) -> DataFrame:
    """``raw`` itself if it breaks no rule, else ``ValueError`` with each broken rule and its first values."""
    worst = offending_values(raw).groupBy("rule").agg(
        F.sum("row_count").alias("rows"), F.slice(F.array_sort(F.collect_set("value")), 1, 5).alias("values")).orderBy("rule").collect()
    if worst:
        raise ValueError("; ".join(f"{r.rule}: {r.rows} rows, such as {', '.join(f'{v:g}' for v in r['values'])}" for r in worst))
    return raw


# Deterministic order among rows of one loan and month: latest arrival first,
# then a fixed order over the values so that ties resolve the same way everywhere.
def _latest_first() -> list[Column]:
    return [
        F.col("received_at").desc_nulls_last(),
        F.col("report_date").desc_nulls_last(),
        F.col("charge_off_flag").desc_nulls_last(),
        F.col("charge_off_amount").desc_nulls_last(),
        F.col("outstanding_balance").desc_nulls_last(),
        F.col("loan_amount").desc_nulls_last(),
        F.col("fico_score").desc_nulls_last(),
        F.col("vintage_date").desc_nulls_last(),
        F.col("interest_rate").desc_nulls_last(),
        F.col("term").desc_nulls_last(),
        F.col("fico_band").desc_nulls_last(),
        F.col("risk_grade").desc_nulls_last(),
        F.col("product").desc_nulls_last(),
    ]


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column] | None = None) -> DataFrame:
    """Keep the first row per key under ``order``.

    Rows are dealt out by the first key alone.  Whatever follows per loan then
    needs no further shuffle, and the rows are sorted once, after the shuffle.
    """
    # A 64-bit hash of the key leads the partition spec: the sort then compares
    # an almost-unique binary prefix instead of ids that share long prefixes.
    w = Window.partitionBy("_key_hash", *keys).orderBy(*(order if order is not None else _latest_first()))
    hashed = df.repartition(keys[0]).withColumn("_key_hash", F.xxhash64(*keys))
    return hashed.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "_key_hash")


def _with_optional(df: DataFrame) -> DataFrame:
    """Add optional panel columns that the input lacks, as typed nulls."""
    optional = {
        "outstanding_balance": "double", "interest_rate": "double", "term": "int",
        "fico_band": "string", "risk_grade": "int", "product": "string",
        "received_at": "timestamp",
    }
    missing = {c: F.lit(None).cast(t) for c, t in optional.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def split_panel(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a raw tape into (accepted rows, rejected rows with ``reject_reason``).

    Accepted rows are neither deduplicated nor enriched yet.
    """
    require_columns(raw, REQUIRED_COLUMNS, "loan panel")
    df = with_reject_reason(_with_optional(nan_to_null(raw)))
    accepted = df.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = df.filter(F.col("reject_reason").isNotNull())
    return accepted, rejected


def enrich_bands(df: DataFrame) -> DataFrame:
    """Fill a missing band from the score and a missing grade from the band."""
    band = F.coalesce(F.col("fico_band"), band_of(F.col("fico_score")))
    return df.withColumn("fico_band", band).withColumn(
        "risk_grade", F.coalesce(F.col("risk_grade"), grade_of(F.col("fico_band")))
    )


def clean_panel(raw: DataFrame) -> DataFrame:
    """The clean panel: one validated row per loan_id and seasoning_month.

    Columns are ``PANEL_COLUMNS``.  See the module docstring for the rules.
    """
    accepted, _ = split_panel(raw)
    deduped = latest_per_key(accepted.select(*PANEL_COLUMNS), ["loan_id", "seasoning_month"])
    return enrich_bands(deduped).select(*PANEL_COLUMNS)


def ingest_panel(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Validate a raw tape and write the clean panel, its quarantine and rule counts.

    Writes, under ``out_dir``:

    * ``panel_versions/``  the clean panel as a new version, partitioned by ``vintage_year``;
    * ``quarantine/``  rejected rows with ``reject_reason``;
    * ``violations/``  rows breaking each rule.

    A version counts once it is complete, and the other writes replace their
    folder as a whole, so a rerun after a stop yields the same tables.  Returns the stored clean panel.
    """
    accepted, rejected = split_panel(raw)
    deduped = latest_per_key(accepted.select(*PANEL_COLUMNS), ["loan_id", "seasoning_month"])
    panel = enrich_bands(deduped).select(*PANEL_COLUMNS).withColumn("vintage_year", F.year("vintage_date"))
    panel_path = os.path.join(out_dir, "panel")
    # The planned write sorts each task's rows by year, so a task keeps one
    # open file at a time whatever the number of years.
    panel.write.partitionBy("vintage_year").parquet(new_version(spark, panel_path))
    rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    rule_violation_counts(raw).write.mode("overwrite").parquet(os.path.join(out_dir, "violations"))
    return read_clean_panel(spark, panel_path)


def read_clean_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a stored clean panel with its documented column order."""
    return spark.read.parquet(current_version(spark, path)).select(*PANEL_COLUMNS)
