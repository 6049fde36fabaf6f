"""Mixing sources to target weights by hierarchical budgeting.

A token budget flows down a tree of categories, such as domain, language and source.  Siblings share their
parent's budget by weight, and none gets more than it can supply in the allowed epochs.  What one cannot
use goes to its siblings first; only what the whole family cannot use goes back to the level above.
Each leaf then takes a prefix, as long as its budget, of its documents in a seeded order per epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloss.sources.tables import stored_table


def token_count(text: Column) -> Column:
    """Words of a text, at least one, so that empty documents have a cost too."""
    return F.greatest(F.size(F.split(F.trim(F.coalesce(text, F.lit(""))), r"\s+")), F.lit(1)).cast("bigint")


def share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """``nodes`` with ``budget``: each family's ``parent_budget`` by ``weight``, none above its ``supply``.

    Members run short in the order of their supply per weight.  The first whose supply exceeds its part of
    what is then left sets the level, the budget per weight, for itself and all after it.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("supply") / F.col("weight"), "node")
    used = F.coalesce(F.sum("supply").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharers = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.withColumn("level", F.greatest(F.col("parent_budget") - used, F.lit(0.0)) / sharers)
    enough = F.col("supply") > F.col("level") * F.col("weight")
    level = F.max(F.when(enough, F.col("level"))).over(Window.partitionBy(*parent))
    return nodes.withColumn("budget", F.least("supply", F.coalesce(level * F.col("weight"), "supply"))).drop("level")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float,
                 epochs: int) -> DataFrame:
    """The token budget of each leaf.  ``leaves`` has the level columns and ``tokens``.

    ``weights`` gives, per level, the weight of a category among its siblings; one not named weighs 1.  A category of weight 0
    gets nothing, and its tokens don't count as its parent's either.
    """
    def weigh(level: str) -> Column:
        named = [F.lit(x) for pair in weights.get(level, {}).items() for x in pair]
        return F.coalesce(F.create_map(*named)[F.col(level)], F.lit(1.0)) if named else F.lit(1.0)

    for level in levels:
        leaves = leaves.where(weigh(level) > 0)
    above = None
    for depth, level in enumerate(levels):
        nodes = (leaves.groupBy(*levels[:depth + 1]).agg((F.sum("tokens") * float(epochs)).alias("supply"))
                 .withColumns({"weight": weigh(level), "node": F.col(level)}))
        if above is None:
            nodes = nodes.withColumn("parent_budget", F.lit(float(budget)))
        else:
            nodes = nodes.join(above.withColumnRenamed("budget", "parent_budget"), levels[:depth])
        above = share_out(nodes, levels[:depth]).select(*levels[:depth + 1], "budget")
    return above


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]],
        fraction: float = 0.5, epochs: int = 2, seed: int = 1) -> DataFrame:
    """How many times each document goes into the mixture.

    The budget is ``fraction`` of all tokens.  ``levels`` names the tree's levels from the root down, each
    with the expression that sorts a document into it; null is a category called `none`.  Returns doc_id, the
    level columns, tokens and ``copies``.  A leaf whose budget exceeds its size is taken whole in as many epochs
    as fit, and up to the rest in the next; one seeded order serves all epochs.  A prefix ends with the document
    that reaches the budget.  Repeated rows each count; an empty table gives an empty result.
    """
    names = list(levels)
    rows = stored_table(docs.sparkSession, docs.select(
        "doc_id", *(F.coalesce(v.cast("string"), F.lit("none")).alias(k) for k, v in levels.items()),
        token_count(F.col("text")).alias("tokens"), F.xxhash64(F.lit(seed), "doc_id").alias("place")), "leaves")
    rows = rows.withColumn("slice", F.shiftrightunsigned("place", 48))
    leaves = rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = rows.agg(F.sum("tokens")).first()[0] or 0
    budgets = (leaf_budgets(leaves, names, weights, fraction * total, epochs).join(leaves, names)
               .select(*names, F.floor(F.col("budget") / F.col("tokens")).alias("whole"),
                       (F.col("budget") % F.col("tokens")).alias("rest")))
    ahead = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (rows.groupBy(*names, "slice").agg(F.sum("tokens").alias("tokens"))
              .select(*names, "slice", F.coalesce(F.sum("tokens").over(ahead), F.lit(0)).alias("before"))
              .join(budgets, names, "left"))
    within = Window.partitionBy(*names, "slice").orderBy("place", "doc_id", "tokens").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0))
    copies = F.coalesce(F.col("whole") + (start < F.round("rest")).cast("int"), F.lit(0)).cast("int")
    return rows.join(slices, [*names, "slice"]).select("doc_id", *names, "tokens", copies.alias("copies"))
