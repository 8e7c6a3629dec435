"""Staging tables in the shared directory, and common column helpers for the operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, sha2, substring, transform, unhex

from tickloom.session import get_shared_dir

WORD = r"[^\x20\x09-\x0D]+"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, so the result survives executor loss.

    Unlike a checkpoint, the table supports column pruning and gives the planner size statistics. Its shuffle
    files are cleaned up immediately, and its staging directory is deleted when the application exits.
    """
    spark = df.sparkSession
    path = f"{get_shared_dir(spark)}/staged-{uuid.uuid4().hex}"
    staged = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        staged.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(staged.schema).parquet(path).toDF(*df.columns)


def column(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains a dot."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {existing.lower() for existing in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column, *names: str) -> DataFrame:
    """Expand the fields of ``struct_col`` into the columns ``names``, replacing any with the same names.

    The generator keeps Catalyst from inlining an expensive ``struct_col`` into every filter and column that uses it.
    """
    replaced = {name.lower() for name in names}
    passthrough_cols = [
        column(name) for name in df.columns if name.lower() not in replaced
    ]
    return df.select(*passthrough_cols, inline(array(struct_col)).alias(*names))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def digest(value: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 of ``value``, for use as a join key."""
    return unhex(substring(sha2(value, 256), 1, 32))


def compute_heavy_partition_count(df: DataFrame) -> int:
    """Return the partition count for a stage that is compute-heavy for its data size and must not be coalesced."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
