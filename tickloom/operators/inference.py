"""Run batch inference on sequence windows using saved models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, expr, lit

from tickloom.kernels.lstm import Network
from tickloom.operators.joins import SALT_COLUMN, salt_hot_keys
from tickloom.session import ship_package_with_tasks
from tickloom.sizing import SHARD_WINDOWS, estimate_task_count

# Scoring this many windows costs far more than replicating their model to another task.
_WINDOWS_PER_MODEL_REPLICA = 1_024
_NETWORK_INPUTS = ["units", "weights", "sequence"]


def forecast(
    windows_df: DataFrame, models_df: DataFrame, keys: Sequence[str], steps: int
) -> DataFrame:
    """Replace each window's ``sequence`` with ``forecasts``, its next ``steps`` scaled values.

    ``models_df`` has one row per key, with ``units`` and ``weights``. Every window must have a
    model, and all windows for a model must have the same length. ``windows_df`` is scanned twice.

    Instead of joining the weights to each window, windows and models are shuffled together and sorted
    so that each model directly precedes its windows. Models with many windows are replicated across tasks.
    """
    if steps < 1:
        raise ValueError(f"A forecast needs at least one step, not {steps}")
    ship_package_with_tasks()
    schema = (
        windows_df.drop("sequence")
        .withColumn("forecasts", lit(None).cast("array<double>"))
        .schema
    )
    windows_df, models_df = salt_hot_keys(
        windows_df.withColumn("sequence", col("sequence").cast("array<float>")),
        models_df.select(*keys, "units", "weights"),
        keys,
        min(_WINDOWS_PER_MODEL_REPLICA, SHARD_WINDOWS.of(windows_df)),
    )
    return (
        windows_df.unionByName(models_df, allowMissingColumns=True)
        .repartition(estimate_task_count(windows_df), *keys, SALT_COLUMN)
        .sortWithinPartitions(*keys, SALT_COLUMN, asc_nulls_last("units"))
        .drop(SALT_COLUMN)
        .mapInArrow(partial(_forecast_batches, steps=steps), schema)
    )


def predict(
    windows_df: DataFrame, models_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace each window's ``sequence`` with ``prediction``, its next scaled value."""
    predictions_df = forecast(windows_df, models_df, keys, 1).withColumn(
        "prediction", expr("forecasts[0]")
    )
    return predictions_df.drop("forecasts")


def predict_windows(
    weights: Sequence[float], units: int, sequence_column: str = "sequence"
) -> Column:
    """Score a column of equal-length windows with a single model, without a shuffle."""
    ship_package_with_tasks()
    weight_vector = np.asarray(weights, np.float32)

    @arrow_udf("double")
    def predict_next_value(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network = Network(weight_vector, units)
        for windows in batches:
            yield pa.array(network.predict(_as_matrix(windows)), pa.float64())

    return predict_next_value(col(sequence_column).cast("array<float>"))


def _as_matrix(windows: pa.Array) -> np.ndarray:
    return windows.flatten().to_numpy().reshape(len(windows), -1)


def _forecast_batches(
    batches: Iterator[pa.RecordBatch], steps: int
) -> Iterator[pa.RecordBatch]:
    network = None
    for batch in batches:
        model_indices = np.flatnonzero(batch["units"].is_valid()).tolist()
        scored_batches = []
        for start, end in pairwise(sorted({0, *model_indices, len(batch)})):
            rows = batch[start:end]
            if rows["units"][0].is_valid:
                network = Network(
                    rows["weights"][0].values.to_numpy(), rows["units"][0].as_py()
                )
                rows = rows[1:]
            if len(rows):
                outputs = network.forecast(_as_matrix(rows["sequence"]), steps)
                offsets = np.arange(0, outputs.size + 1, steps, dtype=np.int32)
                forecasts = pa.ListArray.from_arrays(
                    offsets, outputs.astype(np.float64).ravel()
                )
                scored_batches.append(
                    rows.drop_columns(_NETWORK_INPUTS).append_column(
                        "forecasts", forecasts
                    )
                )
        if scored_batches:
            yield pa.concat_batches(scored_batches)
