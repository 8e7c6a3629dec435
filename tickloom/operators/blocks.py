"""Split large ordered groups into blocks so that no task has to hold an entire group.

A small sample identifies the large groups and their block boundaries. The boundaries are then
fixed, so a row's block depends only on its values and is deterministic across passes and retries.
Sampling affects only how work is distributed, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, broadcast, expr, row_number, struct

from tickloom.operators.joins import join_null_safe
from tickloom.sizing import BLOCK_ROWS, estimate_input_bytes

BLOCK_COLUMN = "_block"
SAMPLES_PER_BLOCK = 16
# Past this limit, block size grows instead of block count, which bounds the sample and all per-block tables.
MAX_CUTS = 100_000
# Assumed stored row size, used to skip the sampling job for inputs that fit in one block.
_STORED_ROW_BYTES = 40


def sort_key(order: Sequence[str]) -> Column:
    """Build a struct that sorts by the ``order`` columns, ascending with nulls last."""
    return expr(f"struct({', '.join(f'`{name}` IS NULL, `{name}`' for name in order)})")


@dataclass(frozen=True)
class BlockBoundaries:
    """Block boundaries of the large groups: at most ``MAX_CUTS`` sort keys in total, listed by group."""

    table: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    most_per_group: int
    # Whether enough rows share a sort key to exceed the block size.
    has_heavy_ties: bool

    def locate(self, df: DataFrame, how: str) -> DataFrame:
        """Add ``_block``, a block index that increases with the sort order.

        Rows of unsplit groups are dropped if ``how`` is ``inner``, and get null if it is ``left``.
        """
        blocked_df = self._join(df, how).withColumns(
            {
                "_at": sort_key(self.order),
                BLOCK_COLUMN: expr("if(_cuts IS NULL, NULL, 0)"),
            }
        )
        # Unroll the binary search into one projection per step so that it stays in codegen.
        for bit in reversed(range(self.most_per_group.bit_length())):
            step = 1 << bit
            increment_sql = (
                f"if(get(_cuts, {BLOCK_COLUMN} + {step - 1}) <= _at, {step}, 0)"
            )
            blocked_df = blocked_df.withColumn(
                BLOCK_COLUMN, expr(f"{BLOCK_COLUMN} + {increment_sql}")
            )
        return blocked_df.drop("_cuts", "_at")

    def uncut(self, df: DataFrame) -> DataFrame:
        """Return the rows of groups small enough to fit in one task."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return join_null_safe(df, broadcast(self.table), self.keys, how)


def plan_block_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> BlockBoundaries | None:
    """Choose boundaries for groups larger than one block, or return ``None`` if there are no such groups."""
    return plan_blocks(df, keys, order)[0]


def plan_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[BlockBoundaries | None, int]:
    """Return the boundaries (see :func:`plan_block_boundaries`) and the estimated input size in blocks."""
    block_rows = BLOCK_ROWS.of(df)
    if estimate_input_bytes(df) <= block_rows * _STORED_ROW_BYTES:
        return None, 1
    keys_df = df.select(*keys, *order)
    samples_per_block = min(SAMPLES_PER_BLOCK, block_rows)
    fraction = samples_per_block / block_rows
    summary = _boundaries_from_sample(
        keys_df.sample(fraction, seed=1), keys, order, samples_per_block
    )
    if summary["overflowed"][0].as_py():
        fraction = 0.9 * MAX_CUTS * samples_per_block / keys_df.count()
        summary = _boundaries_from_sample(
            keys_df.sample(fraction, seed=1), keys, order, samples_per_block
        )
    n_blocks = math.ceil((summary["sampled"][0].as_py() or 0) / fraction / block_rows)
    stats = summary.select(["most_per_group", "has_heavy_ties"]).to_pylist()[0]
    if not stats["most_per_group"]:
        return None, n_blocks
    groups = pa.Table.from_struct_array(summary["groups"].combine_chunks().flatten())
    schema = keys_df.select(*keys, array(sort_key(order)).alias("_cuts")).schema
    return (
        BlockBoundaries(
            df.sparkSession.createDataFrame(groups, schema), keys, order, **stats
        ),
        n_blocks,
    )


def _boundaries_from_sample(
    sample_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    samples_per_block: int,
) -> pa.Table:
    """Return one row with sample statistics and every ``samples_per_block``-th sort key of each group."""
    max_samples = MAX_CUTS * samples_per_block
    boundaries_sql = f"sort_array(collect_set(_at) FILTER (WHERE pmod(_rank, {samples_per_block}) = 0)) AS _cuts"
    return (
        sample_df.limit(max_samples)
        .withColumn("_at", sort_key(order))
        .withColumn(
            "_rank", row_number().over(Window.partitionBy(*keys).orderBy("_at"))
        )
        .groupBy(*keys)
        .agg(expr(boundaries_sql), expr("count(1) AS _sampled"))
        .withColumn("_group", struct(*keys, "_cuts"))
        .selectExpr(
            "collect_list(_group) FILTER (WHERE size(_cuts) > 0) AS groups",
            "sum(_sampled) AS sampled",
            f"sum(_sampled) = {max_samples} AS overflowed",
            "max(size(_cuts)) AS most_per_group",
            f"any(size(_cuts) < _sampled div {samples_per_block}) AS has_heavy_ties",
        )
        .toArrow()
    )
