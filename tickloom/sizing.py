"""DataFrame size estimation and the limits that control partitioning and broadcasting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_MB = 1024 * 1024
# Spark's minimum file split size, regardless of the number of cores.
SMALLEST_SPLIT_BYTES = 4 * _MB
# Target number of row blocks sorted per task, so larger inputs use more tasks rather than more memory.
BLOCKS_PER_TASK = 10


@dataclass(frozen=True)
class SizeLimit:
    """A size limit that a session setting can override."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit configured in the session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Groups with more rows than this are split across multiple tasks.
BLOCK_ROWS = SizeLimit("spark.tickloom.blockRows", 100_000)
# A table is broadcast only if its measured size is at most this threshold.
BROADCAST_BYTES = SizeLimit("spark.tickloom.broadcastBytes", 64 * _MB)
# Broadcast threshold for a knowledge base's search index, which packs to less than half its measured size.
INDEX_BROADCAST_BYTES = SizeLimit("spark.tickloom.indexBroadcastBytes", 32 * _MB)
# Maximum training windows per model that a task holds in memory. Larger sets are streamed, with the same result.
SHARD_WINDOWS = SizeLimit("spark.tickloom.shardWindows", 32_768)
# Maximum query terms that a search task holds in memory. Document postings are streamed in batches half this size.
TILE_TERMS = SizeLimit("spark.tickloom.tileTerms", 8_000_000)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the source files and checkpoints of ``df`` without triggering a Spark job."""
    spark = df.sparkSession

    def get_leaf_bytes(leaf) -> int:
        if leaf.nodeName() == "LogicalRDD" and leaf.rdd().isCheckpointed():
            path = spark._jvm.org.apache.hadoop.fs.Path(
                leaf.rdd().getCheckpointFile().get()
            )
            return (
                path.getFileSystem(spark._jsc.hadoopConfiguration())
                .getContentSummary(path)
                .getLength()
            )
        return int(leaf.stats().sizeInBytes())

    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(get_leaf_bytes(leaves.apply(i)) for i in range(leaves.size()))


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast join threshold."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def measure_table_bytes(df: DataFrame) -> int:
    """Run a Spark job to measure the uncompressed size of the values in ``df``."""
    return (
        df.alias("entry")
        .selectExpr(f"sum({_byte_size_sql('entry', df.schema)})")
        .first()[0]
        or 0
    )


def _byte_size_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression for the number of bytes that ``value`` occupies in a row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _byte_size_sql(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_size_sql = _byte_size_sql("element", data_type.elementType)
        return f"8L + coalesce(aggregate({value}, 0L, (total, element) -> total + {element_size_sql}), 0)"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _byte_size_sql(f"map_entries({value})", ArrayType(entry_type))
    return "8L"


def estimate_task_count(df: DataFrame) -> int:
    """Estimate tasks for CPU-bound work: one per MB up to the shuffle partition count, but at least one per core."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        min(estimate_input_bytes(df) // _MB, shuffle_partitions),
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` before expensive work if it is so small that Spark would leave cores idle.

    Larger inputs are returned unchanged. Grouping by ``keys`` afterwards needs no second shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *keys)
        if estimate_input_bytes(df) < SMALLEST_SPLIT_BYTES * cores
        else df
    )
