"""From raw documents to packed training sequences.

Five stages run in order, each over all that the one before kept.  ``run`` stores the result of every
stage as Parquet under the session's shared folder and starts the next from it, so a lost executor costs
the stage in flight at most.  The last stage returns pieces of documents in training sequences.

All stages but the last keep every column of the documents, whatever its name.  A null text counts as empty after the
first stage, which drops it; a null language or source is a category of its own in the mixture.  Rows that repeat both id and
text are reduced to one by the second stage.  An empty table passes through as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloss.llm import exact_dedup, jobs, language, mixing, near_join, packing
from cohortloss.sources.tables import read_table, stored_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the language of their text in place of their label; texts that are null or have no letter go."""
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    judged = language.identify(rows, language.training_sample(docs)).where(F.col("text").rlike(r"\p{L}"))
    return judged.select(F.col("row").withField("lang", F.col("lang_pred")).alias("row")).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs, exact_dedup.new_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by near-equal shingle sets."""
    return near_join.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A mixture at the target weights that holds most of the tokens, each document once at most."""
    # Rows are told apart by id and text.
    rows = docs.select(F.xxhash64("doc_id", "text").alias("id"), F.struct(*docs.columns).alias("row"))
    keyed = rows.select(F.col("id").alias("doc_id"), "row.text", "row.lang", "row.source")
    chosen = mixing.mix(keyed, jobs.mixture_levels(), jobs.WEIGHTS, fraction=0.8, epochs=1).where("copies > 0").select(F.col("doc_id").alias("id"))
    return rows.join(chosen, "id", "left_semi").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in training sequences, with their token ids."""
    return packing.pack(docs, jobs.tokenizer_file())


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored_table(spark, stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
