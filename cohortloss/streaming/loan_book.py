"""The resolved loan book kept current as deliveries arrive.

A streaming aggregate keyed by loan id holds the row that wins: the latest report date, then a fixed order over the
values.  The winner is a maximum, so neither the order of deliveries nor repeated ones change it, and no watermark is needed.
Each batch stores the loans whose row it renewed, in a folder of its own that a replay rewrites.  A loan's largest stored row
is its current one, so a batch costs its own loans, however large the book.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloss.sources.loan_book import BOOK_COLUMNS, split_book

#: What decides between two rows of a loan, larger wins and null is smallest.
ORDER = ["max_report_date", *(c for c in BOOK_COLUMNS if c not in ("loan_id", "max_report_date"))]


def current_rows(rows: DataFrame) -> DataFrame:
    """The winning row per loan id, taken whole."""
    best = rows.groupBy("loan_id").agg(F.max(F.struct(*ORDER)).alias("row"))
    return best.select("loan_id", "row.*").select(*BOOK_COLUMNS)


def read_book(spark: SparkSession, out_dir: str) -> DataFrame:
    """The loan book as of the last finished batch."""
    return current_rows(spark.read.parquet(os.path.join(out_dir, "loans")))


def run_loan_book_stream(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str, checkpoint_dir: str, files_per_batch: int = 8) -> DataFrame:
    """Take in every delivery now in ``source_dir`` and return the loan book.

    Rows without positive principal go to ``out_dir/quarantine`` and replace nothing.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(source_dir))
    accepted, rejected = split_book(stream)

    def store(renewed: DataFrame, batch: int) -> None:
        renewed.write.mode("overwrite").parquet(os.path.join(out_dir, "loans", f"batch={batch}"))

    quarantine = (rejected.writeStream.format("parquet").option("path", os.path.join(out_dir, "quarantine"))
                  .option("checkpointLocation", os.path.join(checkpoint_dir, "quarantine")).trigger(availableNow=True).start())
    loans = (current_rows(accepted).writeStream.outputMode("update").foreachBatch(store)
             .option("checkpointLocation", os.path.join(checkpoint_dir, "loans")).trigger(availableNow=True).start())
    loans.awaitTermination()
    quarantine.awaitTermination()
    return read_book(spark, out_dir)
