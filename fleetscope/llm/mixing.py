"""Mixing sources to target weights: token budgets down a tree, then a seeded prefix of each leaf."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.session import cut_lineage
from fleetscope.sources.tables import read_table

#: Target weights of siblings by level; a name that is not listed weighs 1.
WEIGHTS: dict[str, dict[str, float]] = {
    "domain": {"short": 1, "article": 3, "long": 2},
    "lang": {"en": 4, "de": 2, "fr": 2, "es": 2},
    "source": {},
}
#: Tokens to select, as a share of those there are, and how often a document may be repeated.
SELECTED_SHARE = 0.5
MOST_EPOCHS = 4
#: A leaf's documents are dealt by hash into so many slots; only the slot where the budget ends is sorted.
SLOTS = 4096


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    column = F.lit(1.0)
    for name, weight in weights.get(level, {}).items():
        column = F.when(F.col(level) == name, F.lit(float(weight))).otherwise(column)
    return F.greatest(column, F.lit(1e-9))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]], share: float, epochs: int) -> DataFrame:
    """``leaves`` (levels and tokens) with ``budget``: the tokens to take from each.

    From the root down, a node's budget is split among its children by weight. A child that cannot
    use its part (even with every document ``epochs`` times) leaves the rest to its siblings. As a
    node never gets more than its subtree can give, a shortage moves up only when all siblings are full.
    """
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = None
    for depth, level in enumerate(levels, 1):
        path, parent = levels[:depth], levels[: depth - 1]
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * float(epochs)).alias("room")).withColumn("weight", _weight(level, weights))
        nodes = nodes.join(budgets, parent) if parent else nodes.withColumn("budget", F.lit(total * share))
        # Siblings fill up in the order of room per weight: the first k are full if the others' even part is larger.
        siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        in_order = siblings.orderBy(F.col("room") / F.col("weight"), level)
        before = in_order.rowsBetween(Window.unboundedPreceding, -1)
        onwards = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        even = (F.col("budget") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
        nodes = nodes.withColumn("even", even).withColumn("full", F.col("room") <= F.col("even") * F.col("weight"))
        level_part = F.min(F.when(~F.col("full"), F.struct(F.col("room") / F.col("weight"), level, "even"))).over(siblings)["even"]
        budgets = nodes.withColumn("part", level_part).select(*path, F.when(F.col("full"), F.col("room")).otherwise(F.col("part") * F.col("weight")).alias("budget"))
    return leaves.join(budgets, levels)


def mix_documents(
    docs: DataFrame,
    levels: list[str],
    tokens: Column,
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
    share: float = SELECTED_SHARE,
    epochs: int = MOST_EPOCHS,
    seed: int = 17,
) -> DataFrame:
    """Rows of ``docs`` for a training mix, with ``epoch`` (from 0) and ``n_tokens``; a row returns once for each epoch.

    Each leaf of the tree of ``levels`` is read epoch after epoch, each in its own seeded order, until its
    budget is used; the last document is the last that still fits. Documents without tokens are
    never selected. A null name is a leaf called ''. Equal ids fall in one place of the order and
    are selected together. Columns of ``docs`` named epoch or n_tokens are replaced.
    """
    names = {level: F.coalesce(F.col(level).cast("string"), F.lit("")) for level in levels}
    measured = docs.select("doc_id", *(c.alias(k) for k, c in names.items()), tokens.cast("long").alias("n")).where("n > 0")
    leaves = cut_lineage(measured.groupBy(*levels).agg(F.sum("n").alias("tokens")))
    budgets = leaf_budgets(leaves, levels, weights, share, epochs)
    # The epoch where the budget ends, and what is left for it; all epochs before are whole.
    last = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    plan = cut_lineage(budgets.select(*levels, last.alias("last"), (F.col("budget") - last * F.col("tokens")).alias("left")))

    place = lambda epoch: F.xxhash64("doc_id", F.lit(seed), epoch)
    slot = F.shiftrightunsigned("place", 64 - SLOTS.bit_length() + 1)
    ordered = F.col("place").bitwiseXOR(F.lit(-(2**63)))  # signed order of the unsigned hash
    placed = measured.join(plan, levels).withColumn("place", place(F.col("last"))).withColumn("slot", slot)
    slots = placed.groupBy(*levels, "left", "slot").agg(F.sum("n").alias("n"))
    before = Window.partitionBy(*levels).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    ends = slots.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).where("before <= left AND before + n > left")
    in_slot = placed.join(ends.select(*levels, "slot", "before"), [*levels, "slot"]).withColumn("order", ordered)
    so_far = F.sum("n").over(Window.partitionBy(*levels).orderBy("order"))
    cuts = in_slot.withColumn("so_far", F.col("before") + so_far).groupBy(*levels, "slot").agg(F.max(F.when(F.col("so_far") <= F.col("left"), F.col("order"))).alias("cut"))
    plan = cut_lineage(plan.join(cuts, levels, "left").select(F.struct(*levels).alias("leaf"), "last", "slot", "cut"))

    kept = [c for c in docs.columns if c not in ("epoch", "n_tokens")]
    rows = docs.select(*kept, F.struct(*(c.alias(k) for k, c in names.items())).alias("leaf"), tokens.cast("long").alias("n_tokens")).where("n_tokens > 0")
    rows = rows.join(plan, "leaf").withColumn("place", place(F.col("last")))
    within = (slot < F.col("slot")) | ((slot == F.col("slot")) & (ordered <= F.col("cut")))
    times = F.col("last").cast("int") + F.coalesce(within, F.lit(False)).cast("int")
    return rows.withColumn("times", times).where("times > 0").select(*kept, F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch"), "n_tokens")


WORDS = r"regexp_count(text, '[^\\x20\\x09-\\x0D]+')"


def with_domain(docs: DataFrame) -> DataFrame:
    """The form of a document is its domain: short up to 150 words, article up to 1,000, else long."""
    words = F.expr(WORDS)
    return docs.withColumn("domain", F.when(words <= 150, "short").when(words <= 1000, "article").otherwise("long"))


def training_mix(spark: SparkSession, root: str) -> DataFrame:
    """Documents selected for training by domain, language and source, once for each epoch."""
    docs = with_domain(read_table(spark, root, "documents").select("doc_id", "text", "lang", "source"))
    return mix_documents(docs, ["domain", "lang", "source"], F.expr(WORDS)).drop("text")
