"""The vintage triangle maintained continuously as servicing rows arrive.

Arriving rows are validated like a tape: bad ids are dropped, and rule breakers go to a quarantine stream.  A streaming
aggregate keyed by loan and year of age keeps every accepted row.  The row received last holds (latest received first, with the
same tie order as the batch panel), so each row is in force from its arrival until another replaces it.  Late rows need
no watermark: whenever one lands, the spans of its loan and month are set anew.

A micro-batch turns the changed spans into signed sums per vintage, band, month, report date and month of arrival, and
adds them to a table of such cells.  Its size depends on vintages, bands and months, not on the number of loans.
Whatever is published comes from these cells, so a batch costs its own rows plus the cells, however long the history; and
because cells know when each change arrived, they also give the triangle as it was known at any earlier month.

Money sums are decimals, so that a replaced row cancels exactly.  Tables are written as one version per batch; a
replayed batch rewrites its own version from the one before it.  The checkpoint carries the state and the source offsets
across restarts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloss.functions.bands import band_of
from cohortloss.functions.dates import month_start
from cohortloss.operators.triangle import triangle_from_cells
from cohortloss.sources.panel import PANEL_COLUMNS, split_panel

KEY = ["loan_id", "seasoning_month"]

# Latest arrival first, then a fixed order over the values: the same order the
# batch panel uses to pick one row per loan and month.  Larger wins; null is
# smallest.
ORDER = [
    "received_at", "report_date", "charge_off_flag", "charge_off_amount", "outstanding_balance",
    "loan_amount", "fico_score", "vintage_date", "interest_rate", "term", "fico_band", "risk_grade",
    "product",
]

CELL = ["vintage_date", "fico_band", "seasoning_month", "report_date", "arrival_month"]
MONEY = "decimal(38,12)"
AMOUNTS = {"principal": "loan_amount", "balance": "outstanding_balance", "charge_off": "charge_off_amount"}
COUNTS = ["rows", "received", "late"]

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
#: Each batch uploads its changes only, and all stores of an executor share one bounded memory.
STATE_STORE = {
    PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def loan_rows(accepted: DataFrame) -> DataFrame:
    """Stateful step: every row of the loans and years of age that a batch touches, with the start of the batch that brought it.

    One entry holds a year of a loan, since the state store costs far more per entry than per row.
    """
    year = F.floor(F.col("seasoning_month") / 12).alias("year")
    kept = F.struct("seasoning_month", *ORDER, F.current_timestamp().alias("batch"))
    loans = accepted.withColumn("kept", kept).groupBy("loan_id", year).agg(F.collect_list("kept").alias("kept"))
    return loans.select("loan_id", F.current_timestamp().alias("now"), F.inline("kept"))


def cell_changes(rows: DataFrame) -> DataFrame:
    """The signed changes that a batch makes, from the rows of ``loan_rows``.

    A row comes with its own arrival and goes with that of the next row of its loan and month.  A row of an earlier batch has come
    already; if its next row is another one now, the earlier end is taken back.  Equal rows cancel but for the last.
    ``received`` is 1 for rows that the batch itself brought, repeats included.
    """
    rows = rows.withColumns({"hash": F.xxhash64(*KEY), "new": F.col("batch") == F.col("now"), "arrival": F.struct(month_start(F.col("received_at")).alias("month"))})
    rows = rows.withColumn("old_arrival", F.when(~F.col("new"), F.col("arrival")))
    span = f"OVER (PARTITION BY hash, {', '.join(KEY)} ORDER BY {', '.join(f'{c} ASC NULLS FIRST' for c in ORDER)})"
    rows = rows.withColumns({"next": F.expr(f"lead(arrival) {span}"), "old_next": F.expr(f"lead(old_arrival) IGNORE NULLS {span}")})

    def change(when: Column, sign: int, arrival: str, received: int) -> Column:
        return F.when(when, F.struct(F.lit(sign).alias("sign"), F.col(f"{arrival}.month").alias("arrival_month"), F.lit(received).alias("received")))

    changes = F.array(change(F.col("new"), 1, "arrival", 1), change(F.col("next").isNotNull(), -1, "next", 0),
                      change(~F.col("new") & F.col("old_next").isNotNull(), 1, "old_next", 0))
    changes = rows.withColumn("c", F.explode(changes)).where("c is not null")
    return changes.select(
        "vintage_date", F.coalesce("fico_band", band_of(F.col("fico_score"))).alias("fico_band"), "seasoning_month", "report_date",
        "c.arrival_month", "now", F.col("c.sign").alias("rows"), "c.received",
        F.when(month_start(F.col("report_date")) < F.col("c.arrival_month"), F.col("c.received")).otherwise(0).alias("late"),
        # Negation keeps the decimal type exact; multiplying by the sign would widen it and cut its scale.
        *[F.when(F.col("c.sign") > 0, F.col(source).cast(MONEY)).otherwise(-F.col(source).cast(MONEY)).alias(name) for name, source in AMOUNTS.items()])


def add_up(changes: DataFrame) -> DataFrame:
    """Changes or cells summed per cell; cells in which all has cancelled are dropped."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS] + [F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in AMOUNTS]
    out = changes.groupBy(*CELL).agg(*sums, F.max("now").alias("now"))
    return out.where(" or ".join(f"{c} <> 0" for c in [*COUNTS, *AMOUNTS]))


def triangle_of_cells(cells: DataFrame) -> DataFrame:
    """The vintage triangle from the cell table."""
    present = cells.groupBy(*CELL[:4]).agg(*[F.sum(c).alias(c) for c in ("rows", *AMOUNTS)]).where(F.col("rows") > 0)
    return triangle_from_cells(present.groupBy(*CELL[:3]).agg(
        F.min("report_date").alias("report_date"), F.sum("rows").alias("loan_count"), F.sum("principal").cast("double").alias("total_principal"),
        F.sum("balance").cast("double").alias("total_balance"), F.sum("charge_off").cast("double").alias("total_charge_off")))


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows of the highest ``batch=`` version under ``path`` (below ``before`` if given), or None."""
    try:
        versions = spark.read.parquet(path)
    except AnalysisException:
        return None
    if before is not None:
        versions = versions.filter(F.col("batch") < before)
    last = versions.agg(F.max("batch")).first()[0]
    if last is None:
        return None
    return versions.filter(F.col("batch") == last).drop("batch")


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started here keep their state in RocksDB on the executors' disks, unless the session names a store itself.

    The default store holds every row ever accepted in the executors' heaps, which a long history fills.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    if before[PROVIDER] is None:
        for key, value in STATE_STORE.items():
            spark.conf.set(key, value if before[key] is None else before[key])
    try:
        yield
    finally:
        for key in STATE_STORE:
            if before[key] is None:
                spark.conf.unset(key)


class _Versions:
    """Writes one version of each table per batch and removes those of this run that no replay can need."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir, self.written = spark, out_dir, {}

    def write(self, df: DataFrame, table: str, batch: int) -> DataFrame:
        path = os.path.join(self.out_dir, table, f"batch={batch}")
        df.write.mode("overwrite").parquet(path)
        mine = self.written.setdefault(table, [])
        mine.append(path)
        while len(mine) > 2:  # the last one, and the one before it that a replay would start from
            old = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(mine.pop(0))
            old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
        return self.spark.read.parquet(path)


def run_panel_stream(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str, checkpoint_dir: str,
                     table: str, publish: Callable[[DataFrame], DataFrame], files_per_batch: int = 8) -> DataFrame:
    """Process every file now in ``source_dir``, publishing ``publish(cells)`` as ``table`` after each batch; returns it.

    ``trigger(availableNow=True)`` drains what has landed in bounded batches
    and stops; run it on a schedule, or switch the trigger to a processing
    time to keep it running.  Rejected rows are appended to
    ``out_dir/quarantine`` with their reason.
    """
    versions = _Versions(spark, out_dir)

    def refresh(rows: DataFrame, batch: int) -> None:
        fresh = versions.write(add_up(cell_changes(rows)), "changes", batch)
        before = latest_version(spark, os.path.join(out_dir, "cells"), before=batch)
        if before is not None:
            # Batches are told apart by their start.
            last, now = before.agg(F.max("now")).first()[0], fresh.agg(F.min("now")).first()[0]
            if last is not None and now is not None and last >= now:
                raise RuntimeError(f"the clock stands at {now}, before the last batch of {last}; start again when it has passed that time")
        cells = versions.write(add_up(fresh if before is None else before.unionByName(fresh)), "cells", batch)
        versions.write(publish(cells), table, batch)

    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(source_dir))
    accepted, rejected = split_panel(stream)
    quarantine = (rejected.writeStream.format("parquet").option("path", os.path.join(out_dir, "quarantine"))
                  .option("checkpointLocation", os.path.join(checkpoint_dir, "quarantine"))
                  .trigger(availableNow=True).start())
    with _state_on_disk(spark):
        cells = (loan_rows(accepted.select(*PANEL_COLUMNS)).writeStream.outputMode("update").foreachBatch(refresh)
                 .option("checkpointLocation", os.path.join(checkpoint_dir, "triangle"))
                 .trigger(availableNow=True).start())
    cells.awaitTermination()
    quarantine.awaitTermination()
    published = latest_version(spark, os.path.join(out_dir, table))
    if published is None:
        raise ValueError(f"no {table} has been published under {out_dir}")
    return published


def run_triangle_stream(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str,
                        checkpoint_dir: str, files_per_batch: int = 8) -> DataFrame:
    """The vintage triangle over every file now in ``source_dir``, kept up to date batch by batch."""
    run_panel_stream(spark, source_dir, schema, out_dir, checkpoint_dir, "triangle", triangle_of_cells, files_per_batch)
    return read_triangle(spark, out_dir)


def read_triangle(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest triangle a stream has published, in the batch triangle's column order."""
    cols = ["vintage_date", "fico_band", "seasoning_month", "report_date", "risk_grade", "loan_count",
            "total_principal", "total_balance", "total_charge_off", "charge_off_rate",
            "cumulative_charge_off", "cgco", "avg_loan_size"]
    latest = latest_version(spark, os.path.join(out_dir, "triangle"))
    if latest is None:
        raise ValueError(f"no triangle has been published under {out_dir}")
    return latest.select(*cols)
