"""Mixes sources to target weights by handing a token budget down a tree, such as domain, language, source.

A node shares its budget among its children by weight. What a child can't supply goes to its siblings, and only
when a whole subtree is exhausted does the shortage reach the siblings of an ancestor. A leaf's documents form
a stream of epochs, each in its own seeded order, and the leaf gives the prefix that holds its budget.

Texts are never shuffled, and no leaf is sorted: the end of its prefix is found by narrowing ranges of the order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    call_function,
    coalesce,
    col,
    count,
    element_at,
    explode,
    floor,
    least,
    lit,
    log2,
    posexplode,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.staging import WORD, column, materialize
from tickloom.operators.joins import join_lookup

# Weights are held as whole numbers, the largest of a level being this, so that budgets add up exactly.
_WEIGHT_SCALE = 10**9


@dataclass(frozen=True)
class MixLevel:
    """A level of the tree: its column, and the weights of siblings by their value or by their whole path."""

    column: str
    weights: Mapping[str | None | tuple[str | None, ...], float] = field(
        default_factory=dict
    )
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"The weights of {self.column} must be finite and not negative"
            )

    def weight(self, path: Column) -> Column:
        """The weight of the node that ``path`` leads to."""
        scale = _WEIGHT_SCALE / (max([self.default, *self.weights.values()]) or 1)

        def names(key: str | None | tuple) -> Column:
            if isinstance(key, tuple):
                return path == lit(list(key)).cast("array<string>")
            return element_at(path, -1).eqNullSafe(key)

        paths_first = sorted(self.weights, key=lambda key: not isinstance(key, tuple))
        listed = (
            when(names(key), round(self.weights[key] * scale)) for key in paths_first
        )
        return coalesce(*listed, lit(round(self.default * scale))).cast("long")


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` by ``weight``, giving no child more than its ``capacity``."""
    siblings = Window.partitionBy("parent")
    earlier = siblings.orderBy(col("capacity") / col("weight"), "path").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def before(value: Column) -> Column:
        return coalesce(F.sum(value).over(earlier), lit(0))

    def part(amount: Column, weight: Column, of: Column) -> Column:
        return call_function(
            "div", amount.cast("decimal(19,0)") * weight.cast("decimal(18,0)"), of
        )

    # Taken by scarcity, a child is exhausted if its share of what the earlier ones leave covers all it has.
    budget = col("budget")
    capacity = col("capacity")
    weight = col("weight")
    exhausted = capacity <= part(
        budget - before(capacity), weight, F.sum(weight).over(siblings) - before(weight)
    )
    left = budget - F.sum(when(col("exhausted"), capacity).otherwise(0)).over(siblings)
    claim = when(col("exhausted"), 0).otherwise(weight)
    claims = F.sum(claim).over(siblings)
    share = least(
        capacity,
        part(left, before(claim) + claim, claims) - part(left, before(claim), claims),
    )
    return children.withColumn("exhausted", exhausted).select(
        "path", when(col("exhausted"), capacity).otherwise(share).alias("budget")
    )


def plan_budgets(
    leaves: DataFrame, levels: Sequence[MixLevel], total_tokens: int, max_epochs: int
) -> DataFrame:
    """Add ``budget`` to ``leaves`` (path, tokens, ...). Leaves with a zero weight on their path are left out.

    The budgets add up to ``total_tokens``, or to all that ``max_epochs`` can give. A task holds one row for
    each child of a node, and none for a document.
    """
    for depth, level in enumerate(levels, 1):
        leaves = leaves.where(level.weight(F.slice("path", 1, depth)) > 0)
    budgets = None
    capacity = (F.sum("tokens") * max_epochs).alias("capacity")
    for depth, level in enumerate(levels, 1):
        nodes = leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(capacity)
        nodes = nodes.withColumns(
            {
                "parent": F.slice("path", 1, depth - 1),
                "weight": level.weight(col("path")),
            }
        )
        if budgets is None:
            budgets = _allocate_budget(
                nodes.withColumn("budget", lit(total_tokens).cast("long"))
            )
        else:
            budgets = _allocate_budget(
                nodes.join(budgets.toDF("parent", "budget"), "parent")
            )
    return leaves.join(budgets, "path")


def _epoch_sort_key(seed: int, epoch: Column, identity: Column) -> Column:
    """A document's place in the order of an epoch."""
    return xxhash64(lit(seed), epoch, identity)


def _find_epoch_cutoffs(units: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """For each leaf, the ``last`` place that its unfinished epoch takes.

    The n documents of a leaf fall into about √n ranges of places. The first step finds the range in which
    the budget runs out, and the second the place within it, so no running sum covers more than about √n rows.
    """
    coarse = 63 - floor(log2("documents") / 2).cast("int")
    search = plan.where("wanted > 0").select(
        "path", "epochs", "wanted", coarse.alias("shift")
    )
    place = _epoch_sort_key(seed, col("epochs"), col("identity"))
    order = Window.partitionBy("path").orderBy("last")
    in_range = call_function("shiftright", place, col("shift"))
    for within, step in ((lit(True), in_range), (in_range == col("last"), place)):
        steps = (
            join_lookup(units, search, ["path"]).where(within).withColumn("last", step)
        )
        steps = steps.groupBy("path", "epochs", "wanted", "shift", "last").agg(
            F.sum("tokens").alias("held")
        )
        still_wanted = col("wanted") - F.sum("held").over(order) + col("held")
        search = materialize(
            steps.withColumn("wanted", still_wanted)
            .where("wanted BETWEEN 1 AND held")
            .drop("held")
        )
    return search.select("path", "last")


def mix_corpus(
    docs: DataFrame,
    levels: Sequence[MixLevel],
    total_tokens: int | None = None,
    corpus_share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    tokens: Column | None = None,
) -> DataFrame:
    """The chosen rows, once for each epoch that takes them, with ``n_tokens`` and ``epoch`` (from 0) added.

    The budget is ``total_tokens``, or else ``corpus_share`` of all tokens. ``tokens`` counts those of a row, by
    default its words. Documents stay whole, so a leaf exceeds its budget by less than its last document.
    The choice depends on the seed and the rows, not on their order or partitions.

    Null is a value like any other at every level. Rows without tokens, such as null and empty texts, are never
    chosen. Rows equal in ``key`` (null or not) and text tie, and are taken together. Other columns pass
    through, unless they have one of the two new names.
    """
    if not levels or max_epochs < 1 or min(corpus_share, total_tokens or 0) < 0:
        raise ValueError(
            "A mix needs a level, an epoch and a budget that is not negative"
        )
    tokens = (regexp_count(column(text), lit(WORD)) if tokens is None else tokens).cast(
        "long"
    )
    rows = docs.select(
        array(*(column(level.column).cast("string") for level in levels)).alias("path"),
        xxhash64(column(key), column(text)).alias("identity"),
        struct(*map(column, docs.columns)).alias("doc"),
        explode(array(tokens)).alias("tokens"),
    ).where("tokens > 0")
    units = materialize(rows.drop("doc"))
    leaves = materialize(
        units.groupBy("path").agg(
            F.sum("tokens").alias("tokens"), count("*").alias("documents")
        )
    )
    if total_tokens is None:
        total_tokens = round(
            corpus_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
        )
    budgets = plan_budgets(leaves, levels, total_tokens, max_epochs)
    plan = materialize(
        budgets.selectExpr(
            "path",
            "documents",
            "int(budget div tokens) AS epochs",
            "budget % tokens AS wanted",
        )
    )
    prefixes = materialize(
        plan.join(_find_epoch_cutoffs(units, plan, seed), "path", "left").select(
            "path", "epochs", "last"
        )
    )

    once_more = coalesce(
        _epoch_sort_key(seed, col("epochs"), col("identity")) <= col("last"), lit(False)
    )
    times = array_repeat(col("tokens"), col("epochs") + once_more.cast("int"))
    others = [
        col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("epoch", "n_tokens")
    ]
    return join_lookup(rows, prefixes, ["path"]).select(
        *others, posexplode(times).alias("epoch", "n_tokens")
    )
