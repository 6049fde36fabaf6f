"""Merging a correction feed into the stored clean panel.

Each feed row restates one loan-month: ``upsert`` sets its report date, flag,
amount, balance and arrival time; ``delete`` removes it.  Per loan and month
the update received last wins (ties go to the larger ``update_id``).  Updates
for loans the panel lacks are quarantined.  Applying a feed is idempotent.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloss.sources.panel import PANEL_COLUMNS, latest_per_key, read_clean_panel
from cohortloss.sources.tables import new_version, stored_table

UPDATE_COLUMNS = ["report_date", "charge_off_flag", "charge_off_amount", "outstanding_balance", "received_at"]


def winning_updates(updates: DataFrame) -> DataFrame:
    """The last update per loan and month."""
    order = [F.col("received_at").desc_nulls_last(), F.col("update_id").desc_nulls_last()]
    return latest_per_key(updates, ["loan_id", "seasoning_month"], order)


def merge_updates(panel: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged panel, updates for unknown loans).

    Panel rows keep every column an update does not set.  A month the loan
    lacks takes those columns from the loan's highest-month row.  The rows of
    the loans that the feed names are stored first; all matching runs on them,
    and the rest of the panel only passes through.
    """
    key = ["loan_id", "seasoning_month"]
    named = updates.select("loan_id").distinct()
    mine = stored_table(panel.sparkSession, panel.select(*PANEL_COLUMNS).join(named, "loan_id", "left_semi"), "named-loans")
    others = panel.select(*PANEL_COLUMNS).join(named, "loan_id", "left_anti")
    win = winning_updates(updates).filter(F.col("op").isin("upsert", "delete")).select(
        *key, "op", *[F.col(c).alias(f"_u_{c}") for c in UPDATE_COLUMNS])
    is_up = F.col("op") == "upsert"
    kept = mine.join(win, key, "left").filter(F.coalesce(F.col("op"), F.lit("")) != "delete").select(*[
        F.when(is_up, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in UPDATE_COLUMNS else F.col(c)
        for c in PANEL_COLUMNS])
    other = [c for c in PANEL_COLUMNS if c not in UPDATE_COLUMNS and c not in key]
    top = mine.groupBy("loan_id").agg(*[F.max_by(c, "seasoning_month").alias(c) for c in other])
    added = (win.filter(is_up).join(mine.select(*key), key, "left_anti").join(top, "loan_id")
             .select(*[F.col(f"_u_{c}").alias(c) if c in UPDATE_COLUMNS else F.col(c) for c in PANEL_COLUMNS]))
    unknown = updates.join(mine.select("loan_id").distinct(), "loan_id", "left_anti")
    return others.unionByName(kept).unionByName(added), unknown


def apply_updates(spark: SparkSession, panel_path: str, updates: DataFrame, work_dir: str) -> DataFrame:
    """Merge ``updates`` into the panel stored at ``panel_path`` and return the stored result.

    The merged panel is written as a new version beside the old one.  Readers
    see it once it is complete, so a stop at any point leaves the old panel
    in force, and a rerun starts from that.  Updates for unknown loans go to
    ``work_dir/quarantine``.
    """
    merged, unknown = merge_updates(read_clean_panel(spark, panel_path), updates)
    return write_merged(spark, merged, unknown, panel_path, os.path.join(work_dir, "quarantine"))


def write_merged(spark: SparkSession, merged: DataFrame, unknown: DataFrame, panel_path: str, quarantine: str) -> DataFrame:
    """Store what ``merge_updates`` returned: the updates for unknown loans, then the panel's next version."""
    unknown.write.mode("overwrite").parquet(quarantine)
    (merged.withColumn("vintage_year", F.year("vintage_date")).write.partitionBy("vintage_year")
     .parquet(new_version(spark, panel_path)))
    return read_clean_panel(spark, panel_path)
