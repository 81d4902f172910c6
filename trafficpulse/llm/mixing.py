"""Mix sources to target weights, with token budgets set down a tree of categories.

The tree's levels are columns, for example domain, language, source.  A node's budget is split
among its children by weight.  A child can't take more than ``max_epochs`` passes over its own
tokens; what it leaves is shared among its siblings first, and only what a whole subtree can't
take goes to its ancestors' siblings.  A leaf spends its budget on whole epochs and then on a
prefix of one more epoch, in an order seeded per epoch.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficpulse.llm.storage import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    """Weight of a node among its siblings: as given for its value, else 1.

    On a level without any weights, nodes weigh as much as they hold.
    """
    out = F.lit(1.0) if level in weights else F.col("room")
    for value, weight in weights.get(level, {}).items():
        out = F.when(F.col(level) == value, float(weight)).otherwise(out)
    return out


def _share_out(nodes: DataFrame, parents: list[str], level: str) -> DataFrame:
    """Split each parent's ``budget`` among its nodes by ``weight``, none above its ``room``.

    Taken in order of room per weight, the nodes that fill up come first; the others share the
    rest by weight.
    """
    family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    ranked = family.orderBy(F.expr("room / weight").asc_nulls_last(), F.col(level))
    up_to = ranked.rowsBetween(Window.unboundedPreceding, -1)
    onward = ranked.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = F.col("room") * F.col("later_weight") <= F.col("weight") * (F.col("budget") - F.col("earlier_room"))
    return (nodes.where("weight > 0")
            .withColumn("share", F.col("share") * F.col("weight") / F.sum("weight").over(family))
            .withColumn("earlier_room", F.coalesce(F.sum("room").over(up_to), F.lit(0.0)))
            .withColumn("later_weight", F.sum("weight").over(onward))
            .withColumn("full", full)
            .withColumn("left", F.col("budget") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(family))
            .withColumn("sharing", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family))
            .withColumn("budget", F.when(F.col("full"), F.col("room"))
                        .otherwise(F.col("left") * F.col("weight") / F.col("sharing")))
            .drop("earlier_room", "later_weight", "full", "left", "sharing"))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]],
                 total: Column, max_epochs: float) -> DataFrame:
    """Token budget of each leaf (columns ``levels`` and ``tokens``), shared out from the root.

    Column ``share`` is the leaf's part of the whole by weights alone.
    """
    whole = float(leaves.agg(total.cast("double")).first()[0] or 0)
    # Text below a node of weight 0 is never taken, so it is no room for the nodes above.
    barred = [F.col(level) == value for level in levels for value, weight in weights.get(level, {}).items() if not weight]
    leaves = leaves.withColumn("usable", F.when(reduce(Column.__or__, barred, F.lit(False)), 0).otherwise(F.col("tokens")))
    plan = None
    for depth, level in enumerate(levels):
        path, parents = levels[:depth + 1], levels[:depth]
        nodes = (leaves.groupBy(*path).agg((F.sum("usable") * float(max_epochs)).alias("room"))
                 .withColumn("weight", _weight(level, weights)))
        if plan is None:
            nodes = nodes.withColumns({"budget": F.lit(whole), "share": F.lit(1.0)})
        else:
            above = plan.select(*[F.col(c).alias(f"up_{c}") for c in parents], "budget", "share")
            same = [F.col(c).eqNullSafe(F.col(f"up_{c}")) for c in parents]
            nodes = nodes.join(above, same).drop(*[f"up_{c}" for c in parents])
        plan = _share_out(nodes, parents, level).drop("room", "weight")
    return plan


def _epoch_order(id_col: str, epoch: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), epoch, F.col(id_col))


def plan_mixture(docs: DataFrame, levels: list[str], weights: dict[str, dict[str, float]] | None = None,
                 total_tokens: int | None = None, max_epochs: float = 4.0, seed: int = 1,
                 id_col: str = "doc_id", text_col: str = "text", keep_all: bool = False) -> tuple[DataFrame, DataFrame]:
    """Budgets and cuts of every leaf, and the documents' token counts behind them.

    Returns (leaves, counted).  leaves: ``levels``, tokens, budget, epochs (whole passes) and
    last_order (the last place in the next epoch's order that is still taken, null for none).
    counted: ``levels``, the id and n_tokens (words) per document.  ``total_tokens`` defaults
    to the tokens there are; with ``keep_all`` it is the least at which every leaf whose weight
    isn't 0 gets a whole epoch.  On a level with weights, those not given are 1; on one without,
    nodes weigh as much as they hold.  A node of weight 0 gets nothing.
    """
    counted = cut_lineage(
        docs.select(F.col(id_col).alias("id"), *levels,
                    F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("n_tokens")),
        "token-counts")
    leaves = cut_lineage(counted.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens")), "leaves")
    total = F.lit(total_tokens) if total_tokens is not None else F.sum("tokens")

    def on_leaf(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        right = right.select(*[F.col(c).alias(f"leaf_{c}") if c in levels else c for c in right.columns])
        return (left.join(right, [F.col(c).eqNullSafe(F.col(f"leaf_{c}")) for c in levels], how)
                .drop(*[f"leaf_{c}" for c in levels]))

    budgets = leaf_budgets(leaves, levels, weights or {}, total, max_epochs)
    if keep_all:
        needed = on_leaf(leaves, budgets).agg(F.max(F.col("tokens") / F.col("share"))).first()[0]
        budgets = leaf_budgets(leaves, levels, weights or {}, F.lit(math.ceil(needed or 0) + 1), max_epochs)
    spent = cut_lineage(
        on_leaf(leaves, budgets, "left")
        .withColumn("budget", F.floor(F.coalesce("budget", F.lit(0.0)) + 1e-6))
        .withColumn("epochs", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(0))
        .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens")), "budgets")
    # The prefix of the last, partial epoch: first by ranges of the order, whose sums are few,
    # then by document inside the one range where the rest runs out.
    open_docs = (on_leaf(counted, spent.where("rest > 0").select(*levels, "epochs", "rest"))
                 .withColumn("order", _epoch_order("id", F.col("epochs"), seed))
                 .withColumn("stretch", F.shiftright("order", 52)))
    running = Window.partitionBy(*levels).orderBy("stretch")
    stretches = (open_docs.groupBy(*levels, "rest", "stretch")
                 .agg(F.sum("n_tokens").alias("n_tokens"), F.max("order").alias("last"))
                 .withColumn("so_far", F.sum("n_tokens").over(running)))
    whole = (stretches.groupBy(*levels)
             .agg(F.max(F.when(F.expr("so_far <= rest"), F.col("last"))).alias("whole_order"),
                  F.min(F.when(F.expr("so_far > rest"), F.col("stretch"))).alias("stretch"),
                  F.min(F.when(F.expr("so_far > rest"), F.expr("rest - (so_far - n_tokens)"))).alias("room")))
    inside = Window.partitionBy(*levels).orderBy("order").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    split = (on_leaf(open_docs.withColumnRenamed("stretch", "own"), whole.where("stretch is not null"))
             .where("own = stretch").withColumn("so_far", F.sum("n_tokens").over(inside))
             .where("so_far <= room").groupBy(*levels).agg(F.max("order").alias("part_order")))
    cuts = on_leaf(whole.select(*levels, "whole_order"), split, "left").select(
        *levels, F.coalesce("part_order", "whole_order").alias("last_order"))
    return cut_lineage(on_leaf(spent, cuts, "left").drop("rest", "share"), "mixture"), counted


def with_copies(docs: DataFrame, leaves: DataFrame, levels: list[str], seed: int = 1,
                id_col: str = "doc_id", name: str = "copies") -> DataFrame:
    """Add how often each document is to be read: the leaf's whole epochs, and one more pass for
    those within its prefix.  Documents that share an id share their place in every order."""
    plan = leaves.select(*[F.col(c).alias(f"leaf_{c}") for c in levels],
                         F.col("epochs").alias("leaf_epochs"), F.col("last_order").alias("leaf_last_order"))
    again = F.coalesce(_epoch_order(id_col, F.col("leaf_epochs"), seed) <= F.col("leaf_last_order"), F.lit(False))
    return (docs.join(plan, [F.col(c).eqNullSafe(F.col(f"leaf_{c}")) for c in levels])
            .withColumn(name, (F.col("leaf_epochs") + again.cast("int")).cast("int"))
            .select(*[c for c in docs.columns if c != name], name))


def mix_sources(docs: DataFrame, levels: list[str], weights: dict[str, dict[str, float]] | None = None,
                total_tokens: int | None = None, max_epochs: float = 4.0, seed: int = 1,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How often to read each document so that the corpus meets the target weights.

    Returns one row per input row: the id, ``levels``, n_tokens and copies (0: left out).  Null
    values form categories of their own.  A null or empty text has no tokens; a leaf without
    tokens gets no copies.  A leaf's chosen tokens stay within its budget, short of it by less
    than its next document (or group of rows that share an id).
    """
    leaves, counted = plan_mixture(docs, levels, weights, total_tokens, max_epochs, seed, id_col, text_col)
    return with_copies(counted, leaves, levels, seed, "id").select(
        F.col("id").alias(id_col), *levels, "n_tokens", "copies")
