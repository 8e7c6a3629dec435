"""Jobs that measure market risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from tickloom.operators.ordered import top_k_per_group
from tickloom.operators.risk import (
    compute_drawdowns,
    find_drawdown_episodes,
    compute_returns,
    summarize_risk,
    compute_rolling_risk,
)
from tickloom.plans.prices import CLOSE_SERIES, WINDOW_LENGTH, read_closes


def simple_returns(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute bar-to-bar returns for each series. The return is null when the previous close is 0."""
    return compute_returns(read_closes(spark, data_dir), CLOSE_SERIES).selectExpr(
        "symbol",
        "seq_no",
        "bar_time",
        "close_price",
        "previous AS previous_close",
        "simple_return",
    )


def running_drawdown(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the running peak and drawdown at each close of every series."""
    drawdowns = compute_drawdowns(read_closes(spark, data_dir), CLOSE_SERIES)
    return drawdowns.select(
        "symbol", "seq_no", "bar_time", "close_price", "peak", "drawdown"
    )


def series_risk_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each symbol's volatility and maximum drawdown over its full history."""
    return summarize_risk(read_closes(spark, data_dir), CLOSE_SERIES)


def rolling_window_risk(
    spark: SparkSession, data_dir: DataDir, *, length: int = WINDOW_LENGTH
) -> DataFrame:
    """Compute rolling volatility and maximum drawdown, by default over the model's input window length."""
    rolling_risk = compute_rolling_risk(
        read_closes(spark, data_dir), CLOSE_SERIES, length
    )
    return rolling_risk.select(
        "symbol", "seq_no", "bar_time", "volatility", "max_drawdown"
    )


def yearly_riskiest_symbols(
    spark: SparkSession, data_dir: DataDir, *, top: int = 10
) -> DataFrame:
    """Return the most volatile symbols of each calendar year, with their maximum drawdowns."""
    dated_closes = (
        read_closes(spark, data_dir)
        .where("bar_time IS NOT NULL")
        .withColumn("bar_year", year("bar_time"))
    )
    yearly_risk = summarize_risk(dated_closes, CLOSE_SERIES.per("bar_year")).where(
        "volatility IS NOT NULL"
    )
    ranked = top_k_per_group(
        yearly_risk,
        ["bar_year"],
        [F.round("volatility", 9).desc(), "symbol"],
        top,
        "risk_rank",
    )
    return ranked.select(
        "bar_year", "risk_rank", "symbol", "n_prices", "volatility", "max_drawdown"
    )


def drawdown_episodes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each drawdown episode with its trough, depth and recovery status."""
    return find_drawdown_episodes(read_closes(spark, data_dir), CLOSE_SERIES)


JOBS = (
    simple_returns,
    running_drawdown,
    series_risk_summary,
    rolling_window_risk,
    yearly_riskiest_symbols,
    drawdown_episodes,
)
