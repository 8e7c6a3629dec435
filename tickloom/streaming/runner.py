"""Helpers for running streaming queries with exactly-once results across restarts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tickloom.sources.inputs import DataDir, stream_input
from tickloom.sources.tables import AppendTable, PartitionedTable

# Number of versions a running stream retains per rewritten partition, so that in-flight reads can finish.
RETAINED_VERSIONS = 20


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger interval for a file stream.

    Without an ``interval`` (e.g. ``"30 seconds"``), the stream processes all available files and stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
        return stream_input(spark, data_dir, name, self.files_per_batch)


def deduplicate_by_id(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by ID. No watermark is set, so IDs never expire and late duplicates are always dropped.

    Spark shuffles all duplicates of a row to one task, so each task first deduplicates locally, using only the IDs.
    """

    @arrow_udf("boolean")
    def is_first_occurrence(ids: pa.Array) -> pa.Array:
        mask = np.zeros(len(ids), bool)
        mask[np.unique(ids, return_index=True)[1]] = True
        return pa.array(mask)

    return stream.where(is_first_occurrence(id_column)).dropDuplicates([id_column])


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    output_table: AppendTable | PartitionedTable,
    trigger_config: Pace,
) -> DataFrame:
    """Call ``write_batch(batch, label)`` for each micro-batch, and read ``output_table`` once the query terminates.

    On restart, Spark replays the last batch with the same label. ``write_batch`` passes the label
    to its writes to make them idempotent. The checkpoint is stored inside the output table's
    directory, because neither is usable without the other.
    """
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, f"batch-{batch_id}"))
        .option("checkpointLocation", f"{output_table.path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not output_table.exists():
        write_batch(stream.sparkSession.createDataFrame([], stream.schema), "no-input")
    return output_table.read()
