"""Compute returns, volatility and drawdown for price series. Prices must be finite."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, stddev_pop, struct

from tickloom.functions.numeric import relative_change
from tickloom.kernels.rolling import window_risk
from tickloom.operators.blocks import sort_key
from tickloom.operators.ordered import (
    SeriesSpec,
    group_size,
    group_row_number,
    lag_value,
    running_max,
    with_window_measures,
)
from tickloom.operators.windows import pack_runs
from tickloom.session import materialize, ship_package_with_tasks


def compute_returns(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add ``seq_no``, ``previous`` and ``simple_return``, dropping the first row of each series."""
    windowed_df = with_window_measures(
        df,
        series.keys,
        series.order,
        seq_no=group_row_number(),
        previous=lag_value(series.value),
    )
    return windowed_df.where("previous IS NOT NULL").withColumn(
        "simple_return", relative_change(series.value, "previous")
    )


def compute_drawdowns(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add ``seq_no``, the running ``peak`` and ``drawdown``, the relative change from that peak."""
    windowed_df = with_window_measures(
        df,
        series.keys,
        series.order,
        seq_no=group_row_number(),
        peak=running_max(series.value),
    )
    return windowed_df.withColumn("drawdown", relative_change(series.value, "peak"))


def summarize_risk(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Compute ``volatility`` and ``max_drawdown`` for each series with at least two prices.

    Volatility is the population standard deviation of the simple returns, not annualised.
    Returns with a previous price of 0 are skipped and counted in ``n_undefined_returns``.
    """
    price_column = series.value
    return (
        with_window_measures(
            df,
            series.keys,
            series.order,
            previous=lag_value(price_column),
            peak=running_max(price_column),
        )
        .groupBy(*series.keys)
        .agg(
            expr("count(1) AS n_prices"),
            expr("count_if(previous = 0) AS n_undefined_returns"),
            stddev_pop(relative_change(price_column, "previous")).alias("volatility"),
            F.abs(F.min(relative_change(price_column, "peak"))).alias("max_drawdown"),
        )
        .where("n_prices >= 2")
    )


def compute_rolling_risk(
    df: DataFrame, series: SeriesSpec, window_size: int
) -> DataFrame:
    """Compute ``volatility`` and ``max_drawdown`` over the ``window_size`` prices ending at each row."""
    if window_size < 2:
        raise ValueError(
            f"Risk needs a window of at least two prices, not {window_size}"
        )
    ship_package_with_tasks()

    # Use a UDF because the running peak resets in each window, which window functions cannot express.
    @arrow_udf("array<struct<volatility: double, max_drawdown: double>>")
    def compute_risk_metrics(runs: pa.Array) -> pa.Array:
        metrics = [window_risk(run.values.to_numpy(), window_size) for run in runs]
        columns = [
            pa.array(np.concatenate(chunks), from_pandas=True)
            for chunks in zip(*metrics)
        ]
        offsets = np.cumsum(
            [0, *(len(volatility) for volatility, _ in metrics)], dtype=np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, ["volatility", "max_drawdown"])
        )

    def pack_price_runs(numbered_df: DataFrame) -> DataFrame:
        return pack_runs(
            numbered_df, series.keys, window_size - 1, [*series.order, series.value]
        )

    return (
        with_window_measures(
            df,
            series.keys,
            series.order,
            then=pack_price_runs,
            seq_no=group_row_number(),
        )
        .select(
            *series.keys,
            expr(f"slice(run, {window_size}, size(run)) AS last"),
            compute_risk_metrics(col("run")[series.value]).alias("risk"),
        )
        .selectExpr(*series.keys, "inline(arrays_zip(last, risk))")
        .select(*series.keys, "last.*", "risk.*")
    )


def find_drawdown_episodes(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Return one row per contiguous period below the running peak, numbered by ``episode_no``."""
    # The most recent peak row serves as the grouping key for the drawdown that follows it.
    peak_key = struct(col(series.value).alias("price"), sort_key(series.order))
    windowed_df = with_window_measures(
        df,
        series.keys,
        series.order,
        seq_no=group_row_number(),
        n=group_size(),
        summit=running_max(peak_key),
    )
    episodes_df = (
        windowed_df.withColumn("price", col(series.value))
        .where("price < summit.price")
        .groupBy(*series.keys, "summit")
        .agg(
            expr("min(seq_no) AS start_no"),
            expr("min(struct(price, seq_no)).seq_no AS trough_no"),
            expr("max(seq_no) AS end_no"),
            expr("summit.price AS peak"),
            expr("min(price) AS trough"),
            expr("max(seq_no) < max(n) AS recovered"),
        )
        .drop("summit")
    )
    return with_window_measures(
        materialize(episodes_df),
        series.keys,
        ["start_no"],
        episode_no=group_row_number(),
    ).select(
        *series.keys,
        "episode_no",
        "start_no",
        "trough_no",
        "end_no",
        "peak",
        "trough",
        F.abs(relative_change("trough", "peak")).alias("depth"),
        "recovered",
    )
