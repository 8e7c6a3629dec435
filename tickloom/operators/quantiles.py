"""Compute exact quantile edges for groups of any size. Inputs must have key columns and a finite ``value``."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    percentile_approx,
)

from tickloom.functions.drift import DriftPolicy, interpolate_sql
from tickloom.functions.numeric import ColumnOrName
from tickloom.operators.blocks import BLOCK_COLUMN, BlockBoundaries, plan_blocks
from tickloom.operators.joins import join_null_safe
from tickloom.operators.ordered import WindowFrames
from tickloom.sizing import BLOCKS_PER_TASK

# The quantile sketch has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4_000

_WHOLE_GROUP_EXPRS = ("0L AS start", "NULL AS n_baseline")


def compute_baseline_profile(
    values: DataFrame, keys: Sequence[str], policy: DriftPolicy = DriftPolicy()
) -> DataFrame:
    """Compute each group's ``n_baseline``, distinct quantile ``edges`` and per-bucket ``baseline_counts``.

    Counts are derived from the ranks at the edges, which avoids bucketing the baseline row by
    row. There are always ``policy.buckets`` counts, zero-padded beyond the last edge.
    """
    # Adding zero normalizes -0.0 to 0.0, so the two cannot become separate edges.
    values = values.selectExpr(*keys, "value + 0D AS value")
    boundaries, n_blocks = plan_blocks(values, keys, ["value"])
    tasks = max(
        values.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_blocks / BLOCKS_PER_TASK),
    )
    if boundaries is None:
        ranked_df = _ranked(values.selectExpr("*", *_WHOLE_GROUP_EXPRS), keys, tasks)
    elif boundaries.has_heavy_ties:
        # Merging ties holds every distinct value of an input task in memory, so skip it for small groups.
        small_groups_df = _ranked(
            boundaries.uncut(values).selectExpr("*", *_WHOLE_GROUP_EXPRS), keys, tasks
        )
        large_groups_df = _ranked(
            _collect_edge_blocks(values, boundaries, policy, "inner"),
            [*keys, BLOCK_COLUMN],
            tasks,
            merge_ties=True,
        )
        ranked_df = small_groups_df.unionByName(large_groups_df.drop(BLOCK_COLUMN))
    else:
        ranked_df = _ranked(
            _collect_edge_blocks(values, boundaries, policy, "left"),
            [*keys, BLOCK_COLUMN],
            tasks,
        )
    edge_neighbours_df = (
        ranked_df.where(_contains_edge_sql("first", "past", policy))
        .groupBy(*keys, "n_baseline")
        .agg(expr("sort_array(collect_list(struct(past, value, below))) AS ranked"))
    )
    return _compute_edges_and_counts(edge_neighbours_df, keys, policy)


def _contains_edge_sql(first: str, end: str, policy: DriftPolicy) -> str:
    """Build a SQL predicate that is true if any rank in ``[first, end)`` is adjacent to a quantile."""
    ranks = policy.fractional_ranks("n_baseline")
    return " OR ".join(
        f"({first} <= floor({rank}) + 1 AND floor({rank}) < {end})" for rank in ranks
    )


def _ranked(
    values: DataFrame, part: Sequence[str], tasks: int, merge_ties: bool = False
) -> DataFrame:
    """Add each row's rank range ``[first, past)`` and ``below``, the count of smaller values.

    Ranks in each window partition are offset by ``start``. A partition with null ``n_baseline`` is a whole group.
    """
    frames = WindowFrames(part, ["value"])
    start = col("start")
    row_count = F.sum("count")
    counts_df = (
        values.groupBy(values.columns).count()
        if merge_ties
        else values.withColumn("count", lit(1))
    )
    counts_df = counts_df.repartition(tasks, *part) if part else counts_df
    first_rank = start + row_count.over(frames.so_far) - col("count")
    return counts_df.withColumns(
        {
            "first": first_rank,
            "below": (
                first_rank if merge_ties else start + F.rank().over(frames.ordered) - 1
            ),
            "n_baseline": coalesce("n_baseline", row_count.over(frames.whole)),
        }
    ).withColumn("past", expr("first + count"))


def _collect_edge_blocks(
    values: DataFrame, boundaries: BlockBoundaries, policy: DriftPolicy, how: str
) -> DataFrame:
    """Select, in one scan, large-group blocks containing an edge, plus all small groups if ``how`` is ``left``."""
    block_keys = [*boundaries.keys, BLOCK_COLUMN]
    frames = WindowFrames(boundaries.keys, [BLOCK_COLUMN])
    row_count = F.sum("count")
    edge_blocks_df = (
        boundaries.locate(values, "inner")
        .groupBy(*block_keys)
        .count()
        .withColumns(
            {
                "start": row_count.over(frames.so_far) - col("count"),
                "n_baseline": row_count.over(frames.whole),
            }
        )
        .where(_contains_edge_sql("start", "start + count", policy))
        .drop("count")
    )
    # Safe to broadcast: this is a subset of the split groups' blocks, whose count is bounded.
    joined_df = join_null_safe(
        boundaries.locate(values, how), broadcast(edge_blocks_df), block_keys, how
    )
    return joined_df.where(f"{BLOCK_COLUMN} IS NULL OR start IS NOT NULL").fillna(
        0, ["start"]
    )


def _compute_edges_and_counts(
    groups_df: DataFrame, keys: Sequence[str], policy: DriftPolicy
) -> DataFrame:
    ranks_sql = f"""transform(array({", ".join(policy.fractional_ranks("n_baseline"))}), rank -> struct(
        rank AS rank, floor(rank) AS low, least(floor(rank) + 1, n_baseline - 1) AS high))"""
    neighbours_sql = f"""transform({ranks_sql}, at -> struct(
        at.rank AS rank,
        filter(ranked, entry -> entry.past > at.low)[0] AS low,
        filter(ranked, entry -> entry.past > at.high)[0] AS high))"""
    edge_sql = interpolate_sql("pair.low.value", "pair.high.value", "pair.rank")
    points_sql = f"""sort_array(array_distinct(transform({neighbours_sql}, pair -> struct(
        {edge_sql} AS edge,
        if({edge_sql} > pair.low.value, floor(pair.rank) + 1, pair.low.below) AS below))))"""
    counts_sql = f"""transform(sequence(0, {policy.buckets - 1}), i -> CASE
        WHEN i < size(points) - 2 THEN points[i + 1].below - points[i].below
        WHEN i = greatest(size(points) - 2, 0) THEN n_baseline - points[i].below
        ELSE 0L END)"""
    return groups_df.withColumn("points", expr(points_sql)).selectExpr(
        *keys, "n_baseline", "points.edge AS edges", f"{counts_sql} AS baseline_counts"
    )


def approximate_quantiles(
    value: ColumnOrName, policy: DriftPolicy = DriftPolicy()
) -> Column:
    """Aggregate to an array of the exact minimum, interior quantiles from a mergeable sketch, and exact maximum."""
    interior_quantiles = percentile_approx(
        value, policy.quantiles[1:-1], SKETCH_ACCURACY
    )
    return concat(array(F.min(value)), interior_quantiles, array(F.max(value)))
