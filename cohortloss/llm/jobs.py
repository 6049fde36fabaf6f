"""One runnable job per corpus operator: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloss.llm import credentials, decontamination, exact_dedup, html_text, language, mixing, near_join, packing, token_alignment, url_filter
from cohortloss.sources.tables import read_table

#: Token weights of the mixture; categories not named weigh 1.
WEIGHTS = {"domain": {"long-form": 3.0, "article": 2.0, "snippet": 1.0}, "lang": {"en": 3.0}}
#: Hosts with path prefixes, and what happens to the URLs they cover.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names; sequences are packed with the default one."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixture_levels() -> dict[str, F.Column]:
    """Domain by length of text, then language, then source."""
    size = F.coalesce(F.char_length("text"), F.lit(0))
    domain = F.when(size >= 8000, "long-form").when(size >= 800, "article").otherwise("snippet")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def corpus_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each document enters a mixture of half the corpus's tokens at the target weights."""
    return mixing.mix(read_table(spark, base_dir, "documents"), mixture_levels(), WEIGHTS)


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to."""
    return near_join.near_groups(read_table(spark, base_dir, "documents"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document, those found by pattern also as a digest of their places."""
    found = credentials.scan(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans", "n_live", "n_examples")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages may be used, by the longest host and path rule that covers their URL."""
    return url_filter.filter_urls(read_table(spark, base_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract(read_table(spark, base_dir, "pages"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, white space aside."""
    return exact_dedup.find_copies(read_table(spark, base_dir, "documents"), exact_dedup.new_index(spark))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's predicted language, learned from three of four folds of the labelled documents."""
    docs = read_table(spark, base_dir, "documents")
    sample = language.training_sample(docs.where(~language.held_out()))
    judged = language.identify(docs.select("doc_id", "text"), sample)
    return judged.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its token ids."""
    pieces = packing.pack(read_table(spark, base_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in every document."""
    docs = token_alignment.align(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"),
                                 keep_groups=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)))
    return docs.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, and of which items."""
    found = decontamination.find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["words"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "spans")
