"""Jobs that run inference with stored models and evaluate their forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from tickloom.functions.numeric import min_max_unscale
from tickloom.operators.evaluation import score_models, windows_for_models
from tickloom.operators.inference import forecast, predict, predict_windows
from tickloom.operators.joins import join_lookup
from tickloom.operators.metrics import METRICS, regression_metrics
from tickloom.operators.samples import compute_label_scalers, number_samples
from tickloom.operators.serving import (
    rejected_requests,
    score_requests,
    validate_requests,
)
from tickloom.operators.versions import (
    RUN_KEYS,
    is_loadable,
    get_latest_models,
    get_ready_versions,
    get_serving_models,
)
from tickloom.operators.windows import scaled_tail, series_tails
from tickloom.plans.prices import CLOSE_SERIES, WINDOW_LENGTH, read_closes
from tickloom.plans.samples import current_samples
from tickloom.session import materialize, resolve_output_dir
from tickloom.sizing import repartition_if_small
from tickloom.sources.inputs import DataDir, get_table_override, read_input
from tickloom.sources.registry import ModelRegistry
from tickloom.sources.tables import SnapshotTable

FORECAST_STEPS = 5


def read_deployed_runs(
    spark: SparkSession, data_dir: DataDir, folder: str | None = None
) -> DataFrame:
    """Return the runs aliased in ``folder``, falling back to the environment's aliased runs and then to all runs."""
    runs = read_input(spark, data_dir, "model_runs")
    if folder and (registry := ModelRegistry(runs, folder)).aliases.exists():
        return registry.aliased_runs()
    return (
        read_aliased_runs()
        if (read_aliased_runs := get_table_override(data_dir, "aliased_runs"))
        else runs
    )


def read_serving_models(
    spark: SparkSession, data_dir: DataDir, folder: str | None = None
) -> DataFrame:
    """Return each symbol's serving model (the aliased version, or the latest by default) if it is loadable."""
    return materialize(get_serving_models(read_deployed_runs(spark, data_dir, folder)))


def read_requests(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read prediction requests, deduplicating retries by ``request_id``."""
    return repartition_if_small(
        read_input(spark, data_dir, "predict_requests"), "request_id"
    ).dropDuplicates(["request_id"])


def compute_price_scalers(samples: DataFrame) -> DataFrame:
    """Return each snapshot's label range as a scaler for converting predictions back to prices."""
    return compute_label_scalers(samples).selectExpr(
        "symbol", "data_version", "label_min AS data_min", "label_max AS data_max"
    )


def validate_prediction_requests(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Validate each raw prediction request and return its rejection reason, if any."""
    models = get_serving_models(read_deployed_runs(spark, data_dir))
    # Deduplicate after validation, so that only the validation results need to be shuffled.
    validated = validate_requests(
        repartition_if_small(
            read_input(spark, data_dir, "predict_requests"), "request_id"
        ),
        models,
    )
    return validated.select(
        "request_id", "reject_reason", "n_sequences", "n_values"
    ).distinct()


def answer_requests(
    spark: SparkSession, data_dir: DataDir, models: DataFrame, folder: str
) -> DataFrame:
    """Score requests and write ``rejected_requests`` and ``responses``, which records the model run and version."""
    validated = materialize(validate_requests(read_requests(spark, data_dir), models))
    SnapshotTable(spark, folder, "rejected_requests").replace(
        rejected_requests(validated)
    )
    sorted_predictions = expr(
        "sort_array(collect_list(struct(sequence_no, prediction))).prediction AS predictions"
    )
    predictions = (
        score_requests(validated, models).groupBy("request_id").agg(sorted_predictions)
    )
    responses = validated.select(
        "request_id", "symbol", "reject_reason", "run_id", "version"
    )
    return SnapshotTable(spark, folder, "responses").replace(
        responses.join(predictions, "request_id", "left")
    )


def serve_prediction_requests(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Score each request with its symbol's aliased model, or return its rejection reason.

    Uses the latest model if no aliases are stored. Writes the results to ``responses`` and the rejected
    request bodies to ``rejected_requests``.
    """
    folder = resolve_output_dir(spark, output_dir)
    return answer_requests(
        spark, data_dir, read_serving_models(spark, data_dir, folder), folder
    ).drop("run_id")


def predict_test_samples(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score every stored test window with its symbol's latest model, returning scaled and unscaled predictions."""
    samples = materialize(current_samples(spark, data_dir))
    models = read_serving_models(spark, data_dir)
    model_info = models.select("symbol", "version", "sequence_length").join(
        compute_price_scalers(samples), "symbol"
    )
    test_samples = samples.where("dataset = 'test'").select(
        "symbol", "sample_id", "sequence"
    )
    return predict(
        windows_for_models(test_samples, model_info), models, ["symbol"]
    ).select(
        "symbol",
        "sample_id",
        "version",
        "prediction",
        min_max_unscale("prediction").alias("predicted_price"),
    )


def predict_with_shared_model(
    spark: SparkSession, data_dir: DataDir, *, length: int = WINDOW_LENGTH
) -> DataFrame:
    """Score the current windows of all symbols with the single most recently logged ready model."""
    ready_runs = read_input(spark, data_dir, "model_runs").where(
        f"status = 'READY' AND sequence_length = {length}"
    )
    sorted_runs = ready_runs.where(is_loadable()).orderBy(
        desc("logged_at"), desc("run_id")
    )
    model = sorted_runs.select("run_id", "units", "weights").first()
    samples = current_samples(spark, data_dir).where(f"size(sequence) = {length}")
    if model is None:
        return samples.limit(0).selectExpr(
            "symbol", "sample_id", "dataset", "0L AS run_id", "0D AS prediction"
        )
    return samples.select(
        "symbol",
        "sample_id",
        "dataset",
        lit(model.run_id).cast("bigint").alias("run_id"),
        predict_windows(model.weights, model.units).alias("prediction"),
    )


def compare_model_versions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Evaluate every ready version on its symbol's current test set to inform a promotion or rollback."""
    samples = materialize(current_samples(spark, data_dir))
    runs = read_input(spark, data_dir, "model_runs")
    versions = get_ready_versions(runs).where(is_loadable())
    versions = materialize(
        versions.select(*RUN_KEYS, "version", "sequence_length", "units", "weights")
    )
    return (
        score_models(
            versions, samples.where("dataset = 'test'"), compute_price_scalers(samples)
        )
        .join(versions.select(*RUN_KEYS, "version"), RUN_KEYS)
        .join(
            get_latest_models(runs).selectExpr(*RUN_KEYS, "true AS latest"),
            RUN_KEYS,
            "left",
        )
        .selectExpr(
            "run_id",
            "symbol",
            "version",
            "latest IS TRUE AS is_latest",
            "unit",
            "n_test",
            *METRICS,
        )
    )


def forecast_from_tails(tails: DataFrame, models: DataFrame, steps: int) -> DataFrame:
    """Compute scaled ``forecasts`` from each series tail that is long enough for its symbol's model."""
    windows = (
        tails.join(models.select("symbol", "version", "sequence_length"), "symbol")
        .where("size(tail) >= sequence_length")
        .withColumns(
            {
                "sequence": scaled_tail(CLOSE_SERIES, "sequence_length"),
                "last_close": expr("element_at(tail, -1).close_price"),
            }
        )
    )
    return forecast(materialize(windows.drop("tail")), models, ["symbol"], steps)


def forecast_next_steps(
    spark: SparkSession, data_dir: DataDir, *, steps: int = FORECAST_STEPS
) -> DataFrame:
    """Recursively forecast each symbol's next ``steps`` close prices with its latest model."""
    models = read_serving_models(spark, data_dir)
    bars = join_lookup(
        read_closes(spark, data_dir),
        models.select("symbol", "sequence_length"),
        ["symbol"],
    )
    return (
        forecast_from_tails(
            series_tails(bars, CLOSE_SERIES, "sequence_length"), models, steps
        )
        .selectExpr("*", "posexplode(forecasts) AS (at, scaled_forecast)")
        .withColumn("forecast", min_max_unscale("scaled_forecast"))
        .selectExpr(
            "symbol", "at + 1 AS step", "version", "scaled_forecast", "forecast"
        )
    )


def backtest_forecast_horizons(
    spark: SparkSession, data_dir: DataDir, *, steps: int = FORECAST_STEPS
) -> DataFrame:
    """Backtest recursive forecasts from every test window and report the scaled error per horizon."""
    test_samples = current_samples(spark, data_dir).where("dataset = 'test'")
    test_samples = materialize(
        number_samples(materialize(test_samples)).select(
            "symbol", "sample_no", "sequence", "target"
        )
    )
    models = read_serving_models(spark, data_dir)
    origins = windows_for_models(
        test_samples.drop("target"),
        models.select("symbol", "version", "sequence_length"),
    )
    forecasts_with_targets = (
        forecast(origins, models, ["symbol"], steps)
        .selectExpr(
            "symbol",
            "version",
            "sample_no",
            "posexplode(forecasts) AS (ahead, forecast)",
        )
        .selectExpr(
            "symbol",
            "version",
            "ahead + 1 AS horizon",
            "sample_no + ahead AS sample_no",
            "forecast",
        )
        .join(test_samples.drop("sequence"), ["symbol", "sample_no"])
    )
    metrics = regression_metrics(
        forecasts_with_targets, ["symbol", "horizon", "version"], "target", "forecast"
    )
    return metrics.selectExpr(
        "symbol", "horizon", "version", "n_scored AS n_forecasts", "mae", "rmse"
    )


def forecast_error_metrics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute MAE, RMSE, MAPE and R-squared of served forecasts per model and horizon."""
    keys = ["symbol", "run_id", "horizon"]
    forecasts = read_input(spark, data_dir, "forecast_log").select(
        "forecast_id", *keys, "predicted", "actual"
    )
    metrics = regression_metrics(
        forecasts.distinct(), keys, "actual", "predicted", expr("count(1) AS n_served")
    )
    return metrics.selectExpr(
        *keys, "n_scored", "n_served - n_scored AS n_unscored", *METRICS
    )


JOBS = (
    validate_prediction_requests,
    serve_prediction_requests,
    predict_test_samples,
    predict_with_shared_model,
    compare_model_versions,
    forecast_next_steps,
    backtest_forecast_horizons,
    forecast_error_metrics,
)
