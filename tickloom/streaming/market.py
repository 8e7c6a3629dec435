"""Streaming jobs over the market feed.

The feed can be skewed toward one symbol, and a per-key state function would send all its bars to one
task. These jobs therefore store their state in tables and merge each micro-batch using the batch
operators, which split hot symbols across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline, trunc

from tickloom.functions.drift import DriftPolicy
from tickloom.functions.numeric import min_max_unscale
from tickloom.operators.drift import (
    DriftBaseline,
    merge_bucket_counts,
    unpivot_features,
)
from tickloom.operators.joins import join_lookup
from tickloom.operators.risk import summarize_risk
from tickloom.operators.windows import series_tails
from tickloom.plans.drift import (
    BASELINE_CUTOFF,
    MONTH_START,
    get_price_baseline,
    split_at_cutoff,
)
from tickloom.plans.forecasts import forecast_from_tails, read_serving_models
from tickloom.plans.prices import CLOSE_SERIES, filter_finite_closes
from tickloom.session import materialize, resolve_output_dir
from tickloom.sources.inputs import DataDir, read_input
from tickloom.sources.tables import (
    AppendTable,
    PartitionedTable,
    SnapshotTable,
    upsert_by_key,
    symbol_bucket,
)
from tickloom.streaming.runner import RETAINED_VERSIONS, Pace, run_stream

MONITORED_FEATURES = ("close_price", "volume")


def stream_price_drift(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    features: Sequence[str] = MONITORED_FEATURES,
    cutoff: date = BASELINE_CUTOFF,
    policy: DriftPolicy = DriftPolicy(),
    baseline_dir: str | None = None,
    pace: Pace = Pace(),
    output_dir: str | None = None,
) -> DataFrame:
    """Monitor incoming bars for monthly drift against a baseline persisted on the first run.

    If ``baseline_dir`` is set, the first run uses the baseline that ``baseline_quantile_edges`` saved there.
    """
    output_path = resolve_output_dir(spark, output_dir)
    group_keys = ["symbol", "feature"]
    monthly_keys = ["symbol", "feature", "month_start"]
    baseline_table = SnapshotTable(spark, output_path, "monitored_baseline")
    if not baseline_table.exists():
        baseline_bars, _ = split_at_cutoff(
            read_input(spark, data_dir, "price_bars"), cutoff
        )
        baseline_table.replace(
            get_price_baseline(
                baseline_bars, features, policy, baseline_dir
            ).profile.table
        )
    baseline = DriftBaseline.saved(baseline_table.read(), group_keys, policy)
    drift_table = PartitionedTable(
        spark, output_path, "monthly_drift", "month_start", RETAINED_VERSIONS
    )

    def score_drift(counts: DataFrame) -> DataFrame:
        return baseline.judge(counts).select(
            *monthly_keys,
            "n_current",
            "current_counts",
            "n_out_of_range",
            "psi",
            "status",
        )

    def merge_drift(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return score_drift(
            merge_bucket_counts(existing.unionByName(incoming), monthly_keys, policy)
        )

    def process_batch(bars: DataFrame, label: str) -> None:
        feature_values = unpivot_features(bars, features, ["symbol", "month_start"])
        drift_table.upsert(
            score_drift(materialize(baseline.count(feature_values, ["month_start"]))),
            merge_drift,
            label,
        )

    _, bar_stream = split_at_cutoff(pace.read(spark, data_dir, "price_bars"), cutoff)
    bar_stream = bar_stream.selectExpr(
        "symbol", f"{MONTH_START} AS month_start", *features
    )
    return run_stream(bar_stream, process_batch, drift_table, pace).drop(
        "current_counts"
    )


def stream_series_risk(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    pace: Pace = Pace(),
    output_dir: str | None = None,
) -> DataFrame:
    """Update each symbol's monthly volatility and drawdown as bars arrive.

    A late-arriving bar changes the adjacent returns, so close prices are persisted and each
    micro-batch recomputes the affected (symbol, month) pairs.
    """
    output_path = resolve_output_dir(spark, output_dir)
    monthly_series = CLOSE_SERIES.per("month_start")
    closes_table = PartitionedTable(
        spark, output_path, "received_closes", "month_start", RETAINED_VERSIONS
    )
    risk_table = PartitionedTable(
        spark, output_path, "monthly_risk", "year_start", RETAINED_VERSIONS
    )

    def process_batch(bars: DataFrame, label: str) -> None:
        bars = materialize(bars)
        closes = closes_table.read(
            closes_table.upsert(bars, DataFrame.unionByName, label)
        )
        affected_keys = bars.select(*monthly_series.keys).distinct()
        metrics = summarize_risk(
            join_lookup(closes, affected_keys, monthly_series.keys, "left_semi"),
            monthly_series,
        )
        metrics = metrics.drop("n_undefined_returns").withColumn(
            "year_start", trunc("month_start", "year")
        )
        risk_table.upsert(
            materialize(metrics), upsert_by_key(*monthly_series.keys), label
        )

    bar_stream = filter_finite_closes(pace.read(spark, data_dir, "price_bars")).where(
        "bar_time IS NOT NULL"
    )
    return run_stream(
        bar_stream.withColumn("month_start", expr(MONTH_START)),
        process_batch,
        risk_table,
        pace,
    ).drop("year_start")


class _ForecastStateStore:
    """State and output tables for :func:`stream_next_bar_forecasts`.

    A symbol's state is its price count, min/max price and tail (its last ``depth`` bars). The full bar log is
    only read to backfill a tail when the symbol switches to a model with a longer input window.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.log = AppendTable(spark, folder, "forecast_bars")
        self.tails = PartitionedTable(
            spark, folder, "series_tails", "bucket", RETAINED_VERSIONS
        )
        self.forecasts = PartitionedTable(
            spark, folder, "next_bar_forecasts", "bucket", RETAINED_VERSIONS
        )

    def is_settled(self) -> bool:
        """Return whether the tails table exists and is up to date with the bar log."""
        return (latest_commit := self.log.latest()) is not None and self.tails.find(
            latest_commit.label
        ) is not None

    def take_in(self, bars: DataFrame, models: DataFrame, label: str) -> None:
        """Append a micro-batch to the bar log and merge it into the per-symbol tails."""

        def merge_tails(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            partial_tails = existing.join(incoming, "symbol", "left_semi").unionByName(
                incoming
            )
            stats = partial_tails.groupBy("symbol").agg(
                F.sum("n_prices").alias("n_prices"),
                F.min("data_min").alias("data_min"),
                F.max("data_max").alias("data_max"),
            )
            # Use the minimum depth: beyond it, a discarded bar may be more recent than a retained one.
            depths = partial_tails.groupBy("symbol").agg(
                F.min("depth").alias("sequence_length")
            )
            merged_tails = self._tails_of(
                partial_tails.select("symbol", inline("tail")), depths
            ).drop(*stats.columns[1:])
            return upsert_by_key("symbol")(existing, stats.join(merged_tails, "symbol"))

        self.tails.upsert(
            materialize(self._tails_of(self.log.append(bars, label), models)),
            merge_tails,
            label,
        )

    def refresh(self, models: DataFrame) -> None:
        """Recompute forecasts whose bars or model changed, and delete those that no longer have a serving model."""
        forecast_keys = ["symbol", "run_id", "version", "n_prices"]
        serving_models = models.select("symbol", "run_id", "version", "sequence_length")
        pending = (
            self.tails.read()
            .drop("tail")
            .join(serving_models, "symbol")
            .where("n_prices >= sequence_length")
        )
        stale = pending.limit(0)
        if self.forecasts.exists():
            existing = self.forecasts.read()
            pending, stale = pending.join(
                existing, forecast_keys, "left_anti"
            ), existing.join(pending, forecast_keys, "left_anti")
        pending = materialize(pending)
        buckets = self.forecasts.partitions_of(
            pending.select("bucket").union(stale.select("bucket"))
        )
        if not buckets and self.forecasts.exists():
            return

        backfill_symbols = pending.where("depth < sequence_length").select("symbol")
        if not backfill_symbols.isEmpty():
            backfilled_tails = self._tails_of(
                materialize(join_lookup(self.log.read(), backfill_symbols, ["symbol"])),
                models,
            )
            self.tails.upsert(materialize(backfilled_tails), upsert_by_key("symbol"))
        tails = self.tails.read(buckets).join(
            pending.select("symbol", "run_id"), "symbol"
        )
        forecast_col = min_max_unscale(expr("forecasts[0]")).alias("forecast")
        forecasts = forecast_from_tails(tails, models, 1).select(
            *forecast_keys, "last_close", forecast_col, "bucket"
        )
        if self.forecasts.exists():
            forecasts = forecasts.unionByName(
                self.forecasts.read(buckets).join(stale, "symbol", "left_anti")
            )
        self.forecasts.replace(buckets, forecasts)

    @staticmethod
    def _tails_of(bars: DataFrame, windows: DataFrame) -> DataFrame:
        depths = windows.selectExpr("symbol", "sequence_length AS depth")
        bars_with_depth = join_lookup(bars, depths, ["symbol"], "left").fillna(
            1, ["depth"]
        )
        return series_tails(
            bars_with_depth, CLOSE_SERIES.per("depth"), "depth"
        ).withColumn("bucket", symbol_bucket())


def stream_next_bar_forecasts(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    pace: Pace = Pace(),
    output_dir: str | None = None,
) -> DataFrame:
    """Update each symbol's next-close forecast as its bars arrive.

    The model registry is read at startup and in each micro-batch, so model changes also apply to symbols
    with no new bars.
    """
    output_path = resolve_output_dir(spark, output_dir)
    state_store = _ForecastStateStore(spark, output_path)

    def process_batch(bars: DataFrame, label: str) -> None:
        models = read_serving_models(spark, data_dir, output_path)
        state_store.take_in(bars, models, label)
        state_store.refresh(models)

    if state_store.is_settled():
        state_store.refresh(read_serving_models(spark, data_dir, output_path))
    bar_stream = filter_finite_closes(pace.read(spark, data_dir, "price_bars"))
    return run_stream(bar_stream, process_batch, state_store.forecasts, pace).drop(
        "run_id", "bucket"
    )


JOBS = (stream_price_drift, stream_series_risk, stream_next_bar_forecasts)
