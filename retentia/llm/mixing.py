"""Mix a corpus to target weights given for a tree of domains, languages and sources.

The token budget flows down the tree.  At each node it is shared among the
children by weight, but none gets more than its documents can supply in the
allowed epochs; what it can't use goes to its siblings first, and only if they
are all short does it stay with the parent's siblings.  Each leaf then reads
its documents in a seeded order, one order for each epoch, until its budget is
reached.

The cut within an epoch is found from token sums per slice of the order, so no
leaf is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentia.llm.storage import stored

SLICE_BITS = 12
#: Stands for a missing level value.
UNKNOWN = "unknown"


def share_budget(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """``nodes`` with the budget of each, given budget (the parent's), weight and supply.

    With children in order of supply per weight, those before some point use
    up their supply, and the rest share what is left by weight.
    """
    order = Window.partitionBy(*parent).orderBy("ratio", "name")
    nodes = nodes.withColumn("ratio", F.col("supply") / F.col("weight"))
    used = F.coalesce(F.sum("supply").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    nodes = nodes.withColumn("level", (F.col("parent_budget") - used) / weights)
    common = F.max(F.when(F.col("level") < F.col("ratio"), F.col("level"))).over(Window.partitionBy(*parent))
    nodes = nodes.withColumn("common", common)
    budget = F.when(F.col("level") < F.col("ratio"), F.col("common") * F.col("weight")).otherwise(F.col("supply"))
    return nodes.withColumn("budget", budget).drop("ratio", "level", "common")


def node_weight(levels: list[str], weights: Mapping[tuple, float]) -> Column:
    """Weight of the node that ``levels`` lead to."""
    weight = F.lit(1.0)
    for path, value in weights.items():
        if len(path) == len(levels):
            here = F.lit(True)
            for level, name in zip(levels, path):
                here = here & (F.col(level) == name)
            weight = F.when(here, F.lit(float(value))).otherwise(weight)
    return weight


def leaf_budgets(leaves: DataFrame, depth: int, weights: Mapping[tuple, float], total_share: float, max_epochs: int) -> DataFrame:
    """Budget of each leaf; ``leaves`` has level_0, level_1 ... and tokens."""
    levels = [f"level_{i}" for i in range(depth)]
    budgets = leaves.agg((F.sum("tokens") * total_share).cast("double").alias("parent_budget"), F.lit(0).alias("root"))
    for i in range(depth):  # what is left out supplies nothing to the nodes above it
        leaves = leaves.filter(node_weight(levels[: i + 1], weights) > 0)
    for i in range(depth):
        parent = ["root", *levels[:i]]
        nodes = leaves.groupBy(F.lit(0).alias("root"), *levels[: i + 1]).agg((F.sum("tokens") * max_epochs).cast("double").alias("supply"))
        nodes = nodes.withColumn("weight", node_weight(levels[: i + 1], weights)).withColumn("name", F.col(levels[i])).filter("supply > 0")
        shared = share_budget(nodes.join(budgets, parent), parent)
        budgets = shared.select("root", *levels[: i + 1], F.col("budget").alias("parent_budget"))
    return budgets.select(*levels, F.col("parent_budget").alias("budget"))


def mix_sources(
    docs: DataFrame,
    levels: list[Column | str],
    weights: Mapping[tuple, float] | None = None,
    total_share: float = 0.5,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with level_0 ..., mix_tokens and copies: how often each document is read.

    Needs ``doc_id`` and ``text``.  ``levels`` name a document's place in the
    tree from the top down (null counts as ``unknown``).  ``weights`` maps a
    path such as ``("web", "en")`` to that node's weight among its siblings, 1
    if absent; 0 leaves it out.  The budget is ``total_share`` of all tokens;
    no leaf is read more than ``max_epochs`` times.  Tokens are words at ASCII
    white space, and an empty or null text counts one.  The document in which
    a budget ends is taken whole.  Rows that repeat a doc_id are chosen
    together.  An empty table gives an empty result.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    placed = docs.withColumns({
        **{n: F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(UNKNOWN)) for n, c in zip(names, levels)},
        "mix_tokens": F.greatest(F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)), F.lit(1)).cast("long"),
    })
    narrow = stored(placed.select("doc_id", "mix_tokens", *names), "mix-documents")
    leaves = stored(narrow.groupBy(*names).agg(F.sum("mix_tokens").alias("tokens")), "mix-leaves")
    budgets = leaf_budgets(leaves, len(names), weights or {}, total_share, max_epochs).join(leaves, names)
    epochs = F.floor(F.col("budget") / F.col("tokens"))
    budgets = budgets.select(*names, epochs.alias("epochs"), (F.col("budget") - epochs * F.col("tokens")).alias("rest"))
    budgets = stored(budgets, "mix-budgets")

    def order(epoch: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), epoch), 1)

    ordered = narrow.join(budgets, names).withColumn("order", order(F.col("epochs")))
    ordered = ordered.withColumn("slice", F.shiftright("order", 63 - SLICE_BITS))
    slices = ordered.groupBy(*names, "slice").agg(F.sum("mix_tokens").alias("sum"), F.first("rest").alias("rest"))
    before = F.coalesce(F.sum("sum").over(Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = slices.withColumn("before", before).filter("before < rest and before + sum >= rest").select(*names, "slice", "before")
    within = ordered.join(stored(last, "mix-slices"), [*names, "slice"])
    running = F.sum("mix_tokens").over(Window.partitionBy(*names).orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    within = within.withColumn("taken", F.col("before") + running - F.col("mix_tokens")).filter("taken < rest")
    cuts = within.groupBy(*names).agg(F.max(F.struct("order", "doc_id")).alias("cut"))
    # The plan travels in the result's own column, so it meets no column of the input.
    plan = budgets.join(cuts, names, "left").select(*names, F.struct("epochs", "cut").alias("copies"))
    read = placed.drop("copies").join(stored(plan, "mix-plan"), names, "left")
    epochs = F.col("copies.epochs")
    partly = F.struct(order(epochs).alias("order"), F.col("doc_id")) <= F.col("copies.cut")
    copies = F.coalesce(epochs, F.lit(0)) + F.coalesce(partly.cast("int"), F.lit(0))
    return read.withColumn("copies", copies.cast("long"))
