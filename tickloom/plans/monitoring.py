"""Jobs that monitor deployed models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    max_by,
    trunc,
    when,
)

from tickloom.functions.drift import DriftPolicy
from tickloom.functions.numeric import finite_or_null
from tickloom.operators.drift import DriftBaseline
from tickloom.operators.joins import join_lookup
from tickloom.operators.preparation import target_values, with_target_column
from tickloom.operators.quantiles import compute_baseline_profile
from tickloom.operators.versions import RUN_KEYS, get_latest_models
from tickloom.plans.downloads import merge_history
from tickloom.plans.forecasts import forecast_error_metrics, read_deployed_runs
from tickloom.session import materialize, resolve_output_dir
from tickloom.sources.inputs import DataDir, read_input
from tickloom.sources.tables import SnapshotTable

_BASELINE_KEYS = ["symbol", "target", "start_date", "end_date", "buckets"]


def _get_or_create_baselines(
    bars: DataFrame, configs: DataFrame, table: SnapshotTable, policy: DriftPolicy
) -> DataFrame:
    """Return each config's baseline. Baselines missing from ``table`` are computed from ``bars`` and saved."""
    required = configs.withColumn("buckets", lit(policy.buckets)).select(
        *_BASELINE_KEYS, "target_column"
    )
    missing = (
        materialize(required.join(table.read(), _BASELINE_KEYS, "left_anti"))
        if table.exists()
        else required
    )
    if not table.exists() or not missing.isEmpty():
        profiles = compute_baseline_profile(
            target_values(bars, missing), ["symbol"], policy
        ).join(missing, "symbol")
        range_columns = {"data_min": array_min("edges"), "data_max": array_max("edges")}
        table.upsert(profiles.withColumns(range_columns), DataFrame.unionByName)
    return (
        table.read()
        .join(required, _BASELINE_KEYS, "left_semi")
        .drop(*required.columns[1:])
    )


def monitor_deployed_models(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    policy: DriftPolicy = DriftPolicy(),
    output_dir: str | None = None,
) -> DataFrame:
    """Report each deployed model's drift since its training period, along with its live and logged RMSE.

    Baselines are saved to ``model_baselines`` on the first check, so later checks don't need the training bars.
    The report replaces ``model_health``.
    """
    folder = resolve_output_dir(spark, output_dir)
    bars = read_input(spark, data_dir, "price_bars")
    logged_rmse = finite_or_null(col("metrics")["rmse"]).alias("logged_rmse")
    models = get_latest_models(read_deployed_runs(spark, data_dir, folder)).select(
        *RUN_KEYS, "version", logged_rmse
    )
    deployed = materialize(
        with_target_column(read_input(spark, data_dir, "series_configs")).join(
            models, "symbol"
        )
    )

    baselines = _get_or_create_baselines(
        bars, deployed, SnapshotTable(spark, folder, "model_baselines"), policy
    )
    post_training_configs = deployed.withColumns(
        {"start_date": col("end_date"), "end_date": lit(None).cast("date")}
    )
    drift = DriftBaseline(baselines, ["symbol"], policy).compare(
        target_values(bars, post_training_configs)
    )
    live_metrics = (
        forecast_error_metrics(spark, data_dir)
        .where("horizon = 1")
        .select(*RUN_KEYS, "n_scored", "rmse")
    )
    report = (
        deployed.join(drift, "symbol", "left")
        .join(live_metrics, RUN_KEYS, "left")
        .fillna({"n_baseline": 0, "n_current": 0, "n_scored": 0, "status": "no_data"})
        .selectExpr(
            *RUN_KEYS,
            "version",
            "target",
            "start_date",
            "end_date",
            "data_min",
            "data_max",
            "n_baseline",
            "n_current",
            "n_out_of_range",
            "psi",
            "status AS drift_status",
            "logged_rmse",
            "n_scored",
            "rmse AS live_rmse",
        )
    )
    return SnapshotTable(spark, folder, "model_health").replace(report)


def settle_forecast_outcomes(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing forecast actuals with the last close on the due date, from the merged price history.

    The result replaces ``settled_forecasts``, which jobs using this folder as their environment read instead
    of ``forecast_log``. A forecast with no close on its due date stays open for a later run.
    """
    folder = resolve_output_dir(spark, output_dir)
    forecasts = materialize(read_input(spark, data_dir, "forecast_log").distinct())
    history = merge_history(spark, data_dir, folder)
    month_partitions = history.partitions_of(
        forecasts.select(trunc("due_date", "month").alias("month_start"))
    )
    daily_closes = (
        history.read(month_partitions)
        .groupBy("symbol", col("bar_time").cast("date").alias("due_date"))
        .agg(max_by("close_price", "bar_time").alias("history_close"))
    )
    logged_actual = finite_or_null("actual")
    status = (
        when(logged_actual.isNotNull(), "kept")
        .when(col("history_close").isNotNull(), "filled")
        .otherwise("open")
    )
    settled = join_lookup(
        forecasts, daily_closes, ["symbol", "due_date"], "left"
    ).withColumns(
        {"status": status, "actual": coalesce(logged_actual, "history_close")}
    )
    settled = settled.select(*forecasts.columns, "history_close", "status")
    return (
        SnapshotTable(spark, folder, "settled_forecasts")
        .replace(settled)
        .drop("logged_at")
    )


JOBS = (monitor_deployed_models, settle_forecast_outcomes)
