"""Window functions over ordered groups of any size.

A standard window processes each group in one task. This module splits large groups into blocks,
evaluates the window per block, and joins in a small table of carry values from the other blocks.
If there are no large groups, it uses a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    rank,
)

from tickloom.functions.numeric import ColumnOrName
from tickloom.operators.blocks import (
    BLOCK_COLUMN,
    BlockBoundaries,
    plan_block_boundaries,
    sort_key,
)
from tickloom.operators.joins import join_null_safe
from tickloom.session import materialize
from tickloom.sizing import repartition_if_small

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SeriesSpec:
    """The key columns, sort columns and value column that define a series.

    The sort order is ascending with nulls last. Rows that tie must be exact duplicates.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    value: str

    def per(self, *keys: str) -> SeriesSpec:
        """Return a copy of this spec that is also partitioned by ``keys``."""
        return replace(self, keys=(*self.keys, *keys))


class WindowFrames:
    """Window specs that share a partitioning and sort order."""

    def __init__(self, keys: Sequence[str], order: Sequence[str]) -> None:
        self.ordered = Window.partitionBy(*keys).orderBy(*map(asc_nulls_last, order))
        self.before = self.ordered.rowsBetween(Window.unboundedPreceding, -1)
        self.so_far = self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        self.whole = self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )


@dataclass(frozen=True)
class WindowMeasure:
    """A window function and the logic to merge its partial results across blocks."""

    # Evaluates the function within a single block.
    in_block: Callable[[WindowFrames], Column]
    # Aggregates a block into a summary value, given the sort key.
    summary: Callable[[Column], Column]
    # Computes the value carried in from other blocks, as a window over the block summaries.
    carry: Callable[[str, WindowFrames], Column]
    # Combines the block-local value with the carry, which may be null.
    combine: Callable[[str, str], Column]
    # Whether the measure numbers rows within each set of ties.
    counts_copies: bool = False


def group_row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return WindowMeasure(
        lambda frames: F.row_number().over(frames.ordered).cast("bigint"),
        lambda _: count("*"),
        lambda block_count, frames: F.sum(block_count).over(frames.before),
        lambda local, carry: col(local) + coalesce(carry, lit(0)),
    )


def tie_row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number among ties. Ties share a block, so no carry is needed."""

    def number_tied_rows(frames: WindowFrames) -> Column:
        return (
            F.row_number().over(frames.ordered) - rank().over(frames.ordered) + 1
        ).cast("bigint")

    return replace(
        group_row_number(),
        in_block=number_tied_rows,
        combine=lambda local, _: col(local),
        counts_copies=True,
    )


def lag_value(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the previous row's value; ``value`` must never be null."""
    return WindowMeasure(
        lambda frames: lag(value).over(frames.ordered),
        lambda order_key: max_by(value, order_key),
        lambda block_last, frames: lag(block_last).over(frames.ordered),
        coalesce,
    )


def running_max(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the running maximum, including the current row."""
    return WindowMeasure(
        lambda frames: F.max(value).over(frames.so_far),
        lambda _: F.max(value),
        lambda block_max, frames: F.max(block_max).over(frames.before),
        greatest,
    )


def _group_aggregate_measure(
    aggregate: Column, merge: Callable[[str], Column]
) -> WindowMeasure:
    return WindowMeasure(
        lambda frames: aggregate.over(frames.whole),
        lambda _: aggregate,
        lambda partials, frames: merge(partials).over(frames.whole),
        lambda local, carry: coalesce(carry, local),
    )


def group_size() -> WindowMeasure:
    """Return a measure for the group's row count."""
    return _group_aggregate_measure(count("*"), F.sum)


def group_min(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the group's minimum value."""
    return _group_aggregate_measure(F.min(value), F.min)


def group_max(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the group's maximum value."""
    return _group_aggregate_measure(F.max(value), F.max)


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    then: Transform | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted by ``order`` with nulls last.

    If ``keys`` is empty, all rows form one group. ``df`` is scanned up to three times but shuffled
    once, so materialize it first if it is expensive to compute.

    ``then`` is an optional per-group transform of the result. It is applied to small and large groups
    separately, at the cost of an extra scan, so that only the large groups are reshuffled for it.
    """
    postprocess = then or (lambda windowed_df: windowed_df)
    if not keys:
        return postprocess(
            with_window_measures(
                df.withColumn("_all", lit(0)), ["_all"], order, **measures
            ).drop("_all")
        )
    boundaries = plan_block_boundaries(df, keys, order)
    if boundaries is None:
        return postprocess(
            _compute_over_groups(
                repartition_if_small(df, *keys), WindowFrames(keys, order), measures
            )
        )
    if boundaries.has_heavy_ties:
        return postprocess(_compute_with_tiebreaker(df, keys, order, measures))
    if then is None:
        return _compute_over_blocks(df, boundaries, measures, "left")
    small_groups_df = _compute_over_groups(
        boundaries.uncut(df), WindowFrames(keys, order), measures
    )
    return then(small_groups_df).unionByName(
        then(_compute_over_blocks(df, boundaries, measures, "inner"))
    )


def _compute_over_groups(
    df: DataFrame, frames: WindowFrames, measures: dict[str, WindowMeasure]
) -> DataFrame:
    return df.withColumns(
        {name: measure.in_block(frames) for name, measure in measures.items()}
    )


def _compute_with_tiebreaker(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Compute measures with a materialized row ID as a tiebreaker, so duplicates can be split across blocks."""
    indexed_df = materialize(df.withColumn("_copy", monotonically_increasing_id()))
    if tie_measures := {
        name: group_row_number()
        for name, measure in measures.items()
        if measure.counts_copies
    }:
        indexed_df = materialize(
            with_window_measures(indexed_df, [*keys, *order], ["_copy"], **tie_measures)
        )
    other_measures = {
        name: measure for name, measure in measures.items() if name not in tie_measures
    }
    return (
        with_window_measures(indexed_df, keys, [*order, "_copy"], **other_measures)
        if other_measures
        else indexed_df
    ).drop("_copy")


def _compute_over_blocks(
    df: DataFrame,
    boundaries: BlockBoundaries,
    measures: dict[str, WindowMeasure],
    how: str,
) -> DataFrame:
    """Compute measures for only the split groups if ``how`` is ``inner``, or for all groups if it is ``left``."""
    block_keys = [*boundaries.keys, BLOCK_COLUMN]
    local_frames = WindowFrames(block_keys, boundaries.order)
    summary_frames = WindowFrames(boundaries.keys, [BLOCK_COLUMN])
    order_key = sort_key(boundaries.order)
    summaries_df = (
        boundaries.locate(df, "inner")
        .groupBy(*block_keys)
        .agg(
            *(
                measure.summary(order_key).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    carry_df = summaries_df.select(
        *block_keys,
        *(
            measure.carry(name, summary_frames).alias(f"_carry_{name}")
            for name, measure in measures.items()
        ),
    )
    windowed_df = _compute_over_groups(
        boundaries.locate(df, how), local_frames, measures
    )
    # Safe to broadcast: one carry row per block of a split group, so at most 2 * MAX_CUTS rows.
    return (
        join_null_safe(windowed_df, broadcast(carry_df), block_keys, "left")
        .withColumns(
            {
                name: measure.combine(name, f"_carry_{name}")
                for name, measure in measures.items()
            }
        )
        .drop(BLOCK_COLUMN, *(f"_carry_{name}" for name in measures))
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_column: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with a 1-based rank in ``rank_column`` if given.

    Spark also pushes the limit down to each input task, so skewed groups are reduced before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_k_df = df.withColumn("_rank", row_number).where(f"_rank <= {k}")
    return (
        top_k_df.withColumnRenamed("_rank", rank_column)
        if rank_column
        else top_k_df.drop("_rank")
    )
