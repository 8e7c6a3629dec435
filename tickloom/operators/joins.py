"""Lookup joins that handle data skew by broadcasting the table or salting hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tickloom.session import materialize
from tickloom.sizing import (
    BLOCK_ROWS,
    BLOCKS_PER_TASK,
    BROADCAST_BYTES,
    measure_table_bytes,
    is_auto_broadcastable,
    estimate_task_count,
)

SALT_COLUMN = "_salt"
SAMPLES_PER_SALT = 16
# Salt only this many of the hottest keys, to bound the size of the broadcast key list.
MAX_HOT_KEYS = 10_000
# Salts are hash-partitioned across tasks. A few per task balance the load; more only replicate lookup rows.
_SALTS_PER_TASK = 4


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so nulls match as they do in ``groupBy``."""
    key_aliases = {key: f"_their_{key}" for key in keys}
    condition_sql = " AND ".join(
        f"`{left_key}` <=> `{right_key}`" for left_key, right_key in key_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), expr(condition_sql), how
    ).drop(*key_aliases.values())


def salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides so that joining on keys and salt spreads hot keys across partitions.

    Each row of a hot key gets one of several salts, and the key's lookup rows are replicated for
    every salt. All other keys get salt 0. Sampling requires an extra scan of ``df``.
    """
    return _apply_salts(
        df, lookup_df, keys, _sample_hot_keys(df, keys, rows_per_salt)[0]
    )


def _sample_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> tuple[pa.Table, int]:
    """Return each hot ``_key`` with its ``_salts`` count, and the estimated input size in salt buckets."""
    samples_per_salt = min(SAMPLES_PER_SALT, rows_per_salt)
    # Hash the keys so that the list stays small regardless of key length.
    sample_df = df.select(xxhash64(*keys).alias("_key")).sample(
        samples_per_salt / rows_per_salt, seed=1
    )
    counts_with_total = (
        sample_df.rollup("_key")
        .agg(expr(f"ceil(count(1) / {samples_per_salt}) AS filled"))
        .where("filled > 1")
        .orderBy(desc("filled"), asc_nulls_first("_key"))
        .limit(1 + MAX_HOT_KEYS)
        .selectExpr(
            "*",
            f"int(least(filled, {_SALTS_PER_TASK * estimate_task_count(df)})) AS _salts",
        )
        .toArrow()
    )
    return counts_with_total[1:].drop_columns("filled"), max(
        counts_with_total["filled"].to_pylist(), default=1
    )


def _apply_salts(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], hot_keys: pa.Table
) -> tuple[DataFrame, DataFrame]:
    if not len(hot_keys):
        return df.withColumn(SALT_COLUMN, lit(0)), lookup_df.withColumn(
            SALT_COLUMN, lit(0)
        )
    hot_keys_df = broadcast(df.sparkSession.createDataFrame(hot_keys))

    def with_salt_counts(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("_key", xxhash64(*keys)).join(
            hot_keys_df, "_key", "left"
        )

    n_salts = coalesce("_salts", lit(1))
    # Salts are deterministic across task retries, regardless of row order.
    scalar_columns = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    row_salt = pmod(F.hash(spark_partition_id(), *scalar_columns), n_salts)
    exploded_salts = explode(sequence(lit(0), n_salts - 1))
    return (
        with_salt_counts(df).select(*df.columns, row_salt.alias(SALT_COLUMN)),
        with_salt_counts(lookup_df).select(
            *lookup_df.columns, exploded_salts.alias(SALT_COLUMN)
        ),
    )


class LookupTable:
    """A lookup table with few rows per key, materialized and sized once for joins with large DataFrames.

    Uses a broadcast join if the table is within the size limit. Otherwise uses a shuffle join with
    salted hot keys, which scales to larger inputs by adding tasks rather than memory.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]) -> None:
        self.table = materialize(lookup_df)
        self.keys = list(keys)
        self.is_broadcast = measure_table_bytes(self.table) <= BROADCAST_BYTES.of(
            lookup_df
        )

    def attach(
        self, df: DataFrame, how: str = "inner", hot_key_threshold: int | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        A key is hot if its row count exceeds ``hot_key_threshold`` (one block by default; override for large rows).
        """
        if self.is_broadcast:
            return df.join(broadcast(self.table), self.keys, how)
        hot_keys, n_blocks = _sample_hot_keys(
            df, self.keys, hot_key_threshold or BLOCK_ROWS.of(df)
        )
        df, lookup_df = _apply_salts(df, self.table, self.keys, hot_keys)
        n_partitions = math.ceil(n_blocks / BLOCKS_PER_TASK)
        if n_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
            # Spark optimizes a constant salt out of the join keys, so partitioning by it would add a shuffle.
            partition_keys = [*self.keys, SALT_COLUMN] if len(hot_keys) else self.keys
            df, lookup_df = (
                side.repartition(n_partitions, *partition_keys)
                for side in (df, lookup_df)
            )
        return df.join(lookup_df.hint("merge"), [*self.keys, SALT_COLUMN], how).drop(
            SALT_COLUMN
        )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a single-use :class:`LookupTable`, or use a plain join if Spark can auto-broadcast the table."""
    if is_auto_broadcastable(lookup_df):
        return df.join(lookup_df, list(keys), how)
    return LookupTable(lookup_df, keys).attach(df, how)
