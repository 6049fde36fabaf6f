"""Keeping a stored vintage triangle in step with corrections to the panel.

A correction feed touches few cohorts.  Only these are added up again, and the stored triangle takes them over; all
others stay as stored.  The triangle is one row per cohort and month, so a new version of it costs little, and readers
see either the old or the new one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloss.operators.triangle import COHORT, vintage_triangle
from cohortloss.sources.panel import read_clean_panel
from cohortloss.sources.tables import current_version, new_version, stored_table
from cohortloss.sources.updates import merge_updates, winning_updates, write_merged

KEY = ["loan_id", "seasoning_month"]
REPORTED = ["loan_count", "total_charge_off", "cgco"]


def touched_cohorts(panel: DataFrame, updates: DataFrame) -> DataFrame:
    """Cohorts of which a winning update adds, replaces or removes a row, even if no value changes."""
    win = winning_updates(updates).where(F.col("op").isin("upsert", "delete")).select(*KEY, "op")
    rows = panel.select(*KEY, *COHORT).join(win.select("loan_id").distinct(), "loan_id", "left_semi")
    matched = rows.join(win.select(*KEY), KEY, "left_semi")
    # A month that the loan lacks goes to the cohort of its last one.
    last = rows.groupBy("loan_id").agg(*[F.max_by(c, "seasoning_month").alias(c) for c in COHORT])
    added = win.where("op = 'upsert'").join(rows.select(*KEY), KEY, "left_anti").join(last, "loan_id")
    return matched.select(*COHORT).union(added.select(*COHORT)).distinct()


def changed_cohorts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cohorts with any cell that isn't the same in both triangles, doubles compared up to the order in which they were added."""
    cell = [*COHORT, "seasoning_month"]
    values = [c for c in old.columns if c not in cell]
    both = old.select(*cell, F.struct(*values).alias("old")).join(new.select(*cell, F.struct(*values).alias("new")), cell, "full")

    def same(name: str) -> Column:
        a, b = F.col(f"old.{name}"), F.col(f"new.{name}")
        if old.schema[name].dataType.typeName() != "double":
            return a.eqNullSafe(b)
        return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(False))

    equal = F.col("old").isNotNull() & F.col("new").isNotNull()
    for name in values:
        equal &= same(name)
    return both.where(~equal).select(*COHORT).distinct()


def compare(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cells of two triangles side by side, each marked as added, removed or kept."""
    cell = [*COHORT, "seasoning_month"]
    a, b = (t.select(*cell, *[F.col(c).alias(f"{side}_{c}") for c in REPORTED], F.lit(True).alias(side)) for t, side in ((old, "old"), (new, "new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("kept")
    return a.join(b, cell, "full").select(*cell, change.alias("change"), *[f"{side}_{c}" for c in REPORTED for side in ("old", "new")])


def read_triangle(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a stored triangle."""
    return spark.read.parquet(current_version(spark, path))


def store_triangle(spark: SparkSession, triangle: DataFrame, path: str) -> DataFrame:
    """Write a triangle as the next version at ``path``."""
    triangle.write.parquet(new_version(spark, path))
    return read_triangle(spark, path)


def restate_triangle(spark: SparkSession, panel_path: str, triangle_path: str, updates: DataFrame, work_dir: str) -> DataFrame:
    """Apply a correction feed to the stored panel and triangle; returns old and new values of every touched cohort.

    The triangle is written before the panel.  A run that stops between the two starts again from the old panel and finds the same
    cohorts.  Applying a feed once more changes nothing: where all cells of a cohort are as stored, its rows stay, and without any
    other cohort no version is written.  Updates for unknown loans go to ``work_dir/quarantine``.
    """
    panel, stored = read_clean_panel(spark, panel_path), read_triangle(spark, triangle_path)
    # One row per origination month and band.
    touched = F.broadcast(stored_table(spark, touched_cohorts(panel, updates), "touched-cohorts"))
    merged, unknown = merge_updates(panel, updates)
    fresh = stored_table(spark, vintage_triangle(merged.join(touched, COHORT, "left_semi")), "restated-cohorts")
    report = stored_table(spark, compare(stored.join(touched, COHORT, "left_semi"), fresh), "restatement")
    changed = F.broadcast(stored_table(spark, changed_cohorts(stored.join(touched, COHORT, "left_semi"), fresh), "changed-cohorts"))
    if not changed.isEmpty():
        store_triangle(spark, stored.join(changed, COHORT, "left_anti").unionByName(fresh.join(changed, COHORT, "left_semi")), triangle_path)
    write_merged(spark, merged, unknown, panel_path, os.path.join(work_dir, "quarantine"))
    return report
