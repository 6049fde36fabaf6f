"""Exact deduplication against a persistent index of text digests.

Two texts are equal when they match after every space, tab, newline, vertical tab, form feed and
carriage return is deleted.  The index is a Parquet table bucketed and sorted by digest.  A batch
reduces to one entry per digest, the entries already in the index fall out in a sort-merge anti-join,
for which the index side needs neither shuffle nor sort, and the rest is appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloss.sources.tables import job_dir, stored_table

SEPARATORS = r"[\x20\x09-\x0D]+"


class DigestIndex:
    """A bucketed table of (digest, keep_id) that later batches are held against.

    ``path`` is a folder that all executors share.  ``name`` is the catalog name under which the
    session sees it; a new session attaches the same folder again by passing the same path.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = 64):
        self.spark, self.name, self.buckets = spark, name, buckets
        where = path.replace("'", "''")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{where}'")

    def entries(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def add(self, entries: DataFrame) -> None:
        """Append the entries whose digest the index lacks."""
        fresh = entries.select("digest", "keep_id").join(self.entries().hint("merge"), "digest", "left_anti")
        (fresh.repartition(self.buckets, "digest").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.name))


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a fresh folder under the session's shared folder."""
    path = job_dir(spark, "digests")
    return DigestIndex(spark, "digests_" + path.rsplit("-", 1)[1], path)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SEPARATORS, ""), 256))


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, length in code points and SHA-256 of the normalised text; a null text counts as empty."""
    return docs.select("doc_id", F.char_length(F.coalesce(F.col("text"), F.lit(""))).alias("size"), _digest(F.col("text")).alias("digest"))


def find_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """For each row of ``docs``, the document whose text stays.

    Columns: doc_id, keep_id, group_size (rows of this batch with the same text), kept, text_sha256.
    A text that the index holds keeps the document that brought it.  A new text keeps the row with the
    most code points, then the smallest doc_id.  Rows that repeat the keeper's doc_id are all kept; an
    empty table gives an empty result; other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    digests = stored_table(spark, text_digests(docs), "digests")
    best = F.max(F.struct("size", (-F.col("doc_id")).alias("id")))
    groups = digests.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))
    groups = groups.select("digest", (-F.col("best.id")).alias("keep_id"), "group_size")
    index.add(groups)
    # Stored, so that both sides of the join below are plain shuffles, which Spark splits at a hot digest.
    kept = stored_table(spark, groups.drop("keep_id").join(index.entries().hint("merge"), "digest"), "kept")
    return digests.join(kept, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` whose text stays, with all their columns; one of those that share both text and doc_id."""
    found = stored_table(docs.sparkSession, find_copies(docs, index).select("doc_id", "kept", F.unhex("text_sha256").alias("digest")), "copies")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", _digest(F.col("text")).alias("digest"))
    key = ["doc_id", "digest"]
    repeated = stored_table(docs.sparkSession, found.where("kept").groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").select(*key), "repeated-rows")
    gone = found.where("not kept").select(*key).union(repeated)
    longest = Window.partitionBy(*key).orderBy(F.char_length("row.text").desc(), F.to_json("row"))
    one = rows.join(repeated, key, "left_semi").withColumn("n", F.row_number().over(longest)).where("n = 1")
    return rows.join(gone, key, "left_anti").select("row.*").union(one.select("row.*"))
