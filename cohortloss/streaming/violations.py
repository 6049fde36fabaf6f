"""Continuous counts of validation-rule violations by rule and arrival month.

A streaming aggregation keyed by (rule, month of arrival): its state is one
counter per rule and month, however many rows arrive, and lives in the
checkpoint, so a restart neither loses nor recounts rows.  Each batch
rewrites the small result table whole (complete output mode).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloss.functions.dates import month_start
from cohortloss.sources.panel import nan_to_null, rule_checks


def violations(rows: DataFrame) -> DataFrame:
    """One row per broken rule per input row: (rule, received_month)."""
    df = nan_to_null(rows)
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rule_checks()])
    return df.select(month_start(F.col("received_at")).alias("received_month"),
                     F.explode(F.array_compact(names)).alias("rule"))


def count_violations(rows: DataFrame) -> DataFrame:
    """Rows breaking each rule per arrival month (nonzero counts only)."""
    return violations(rows).groupBy("rule", "received_month").agg(F.count(F.lit(1)).alias("violations"))


def run_violation_stream(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str,
                         checkpoint_dir: str, files_per_batch: int = 8) -> DataFrame:
    """Count violations over every file now in ``source_dir``; return the counts table."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(source_dir))
    target = os.path.join(out_dir, "violations")

    def sink(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(target)

    query = (count_violations(stream).writeStream.outputMode("complete").foreachBatch(sink)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(target).select("rule", "received_month", "violations")
