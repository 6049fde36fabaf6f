"""Secret scanning with corpus-wide ownership.

Patterns find candidate credentials.  Whether one is live can't be told from its text, but from who has it: a
value that many owners carry was copied from documentation, while one that stays with its owner is likely a real key.
A documentation example may also fill the repositories of a single owner, far more of them than share a real key.
So the hashes of all candidates are counted over the whole corpus by distinct repository and owner.

Everything here is a Spark expression or join: a text is never handed to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloss.sources.tables import stored_table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, the group that holds the value, and the value's least length.  The order settles equal starts.
KINDS = [("assign", ASSIGN, 1, 12), ("access", "AKIA[A-Z0-9]{14,}", 0, 18), ("hex", "[0-9a-f]{16,}", 0, 16)]
#: Long runs that mix digits with letters; they count only if their value stays with its owner.
LOOSE = ("loose", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}", 0, 24)
#: A value with as many owners, or in as many repositories, is a copied example.
COMMON_OWNERS, COMMON_REPOSITORIES = 3, 10

_SPANS = "array<struct<start:int,rank:int,stop:int,value:bigint>>"


def spans(text: Column, rank: int, pattern: str, group: int, least: int, mixed: bool = False) -> Column:
    """Leftmost non-overlapping matches in code points, with a hash of the value; too short values fall out.

    ``mixed`` asks for values with both a digit and a letter.

    The pieces between the matches give the positions: a match starts behind all pieces and matches before it.
    """
    def places(found: Column) -> Column:
        between = F.transform(F.split(text, pattern, -1), F.char_length)

        def add(done: Column, i: Column) -> Column:
            match, start = found[i], done["at"] + done["gaps"][i]
            stop = start + F.char_length(match)
            value = F.regexp_extract(match, pattern, group)
            fits = F.char_length(value) >= least
            if mixed:
                fits &= value.rlike("[0-9]") & value.rlike("[A-Za-z]")
            kept = F.when(fits, F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"), F.xxhash64(value).alias("value"))))
            return F.struct(stop.alias("at"), done["gaps"].alias("gaps"), F.concat(done["out"], F.coalesce(kept, F.array().cast(_SPANS))).alias("out"))

        begin = F.struct(F.lit(0).alias("at"), between.alias("gaps"), F.array().cast(_SPANS).alias("out"))
        return F.when(F.size(found) > 0, F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), begin, add)["out"]).otherwise(F.array().cast(_SPANS))

    return F.transform(F.array(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), places)[0]


def _joined(found: Column) -> Column:
    names = F.array(*(F.lit(k[0]) for k in [*KINDS, LOOSE]))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["stop"])), ",")


def scan(docs: DataFrame, owner: str = "source") -> DataFrame:
    """Credentials in every text, with the corpus-wide ownership of their values.

    doc_id; n_assign, n_access, n_hex; base (the spans of these kinds as kind:start:stop, in order of start, then
    kind); spans (all, with loose runs that no other span overlaps and whose value is not a common example); n_live
    and n_examples, the spans whose value stays with few owners and repositories and those whose value doesn't.  Each document is a repository;
    a null ``owner`` is one owner.  A null text counts as empty.  Repeated rows are each returned; an empty
    table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.array_sort(F.concat(*(spans(text, i, *kind[1:]) for i, kind in enumerate(KINDS))))
    found = docs.select("doc_id", F.col(owner).alias("owner"), F.monotonically_increasing_id().alias("row"), base.alias("base"), spans(text, len(KINDS), *LOOSE[1:], mixed=True).alias("loose"))
    apart = F.filter("loose", lambda s: ~F.exists("base", lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"])))
    found = stored_table(docs.sparkSession, found.withColumn("loose", apart), "candidates")

    each = found.select("row", "doc_id", "owner", F.explode(F.concat("base", "loose")).alias("span")).select("*", "span.value")
    repositories = each.select("value", "owner", "doc_id").distinct().groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    owners = repositories.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    owners = stored_table(docs.sparkSession, owners, "owners")
    judged = each.join(owners, "value").withColumn("live", (F.col("owners") < COMMON_OWNERS) & (F.col("repositories") < COMMON_REPOSITORIES))
    keep = F.col("live") | (F.col("span.rank") < len(KINDS))
    by_row = judged.groupBy("row").agg(F.array_sort(F.collect_list(F.when(keep, F.col("span")))).alias("spans"),
                                       F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_examples"))
    ranks = F.transform("base", lambda s: s["rank"])
    counts = [(F.size("base") - F.size(F.array_remove(ranks, i))).cast("bigint").alias(f"n_{k[0]}") for i, k in enumerate(KINDS)]
    return found.join(by_row, "row", "left").select(
        "doc_id", *counts, _joined(F.col("base")).alias("base"), F.coalesce(_joined(F.col("spans")), F.lit("")).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_examples", F.lit(0)).alias("n_examples"))
