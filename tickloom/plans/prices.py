"""Jobs that clean, scale and window the market feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when

from tickloom.functions.jsontext import window_to_json
from tickloom.functions.numeric import split_row_count, is_finite, min_max_unscale
from tickloom.operators.metrics import regression_metrics
from tickloom.operators.ordered import (
    SeriesSpec,
    group_size,
    group_row_number,
    lag_value,
    with_window_measures,
)
from tickloom.operators.preparation import configured_bars, prepare_samples, readiness
from tickloom.operators.scaling import apply_scalers, fit_scalers, scale_series
from tickloom.operators.windows import scaled_tail, series_tails, sliding_windows
from tickloom.session import materialize, resolve_output_dir
from tickloom.sources.environment import JobRun
from tickloom.sources.inputs import DataDir, read_input
from tickloom.sources.samples import SampleTables
from tickloom.sources.tables import SnapshotTable

# Default window length and fraction of samples used for training.
WINDOW_LENGTH = 60
TRAIN_RATIO = 0.8

CLOSE_SERIES = SeriesSpec(
    keys=("symbol",), order=("bar_time", "bar_id"), value="close_price"
)
SAMPLE_COLUMNS = (
    "symbol",
    "sample_no",
    "dataset",
    "bar_time",
    "sequence",
    "target",
    "target_unscaled",
)


def filter_finite_closes(bars: DataFrame) -> DataFrame:
    """Select the series columns of bars with a finite close price. Duplicates are kept."""
    return bars.where(is_finite(CLOSE_SERIES.value)).select(
        *CLOSE_SERIES.keys, *CLOSE_SERIES.order, CLOSE_SERIES.value
    )


def read_closes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return filter_finite_closes(read_input(spark, data_dir, "price_bars"))


def scan_configured_prices(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the raw bars for each configured symbol and date range."""
    bars = read_input(spark, data_dir, "price_bars").drop("fetched_at")
    return configured_bars(bars, read_input(spark, data_dir, "series_configs"))


def preprocess_price_series(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Number each symbol's finite close prices chronologically and min-max scale them to [0, 1]."""
    scaled = scale_series(read_closes(spark, data_dir), CLOSE_SERIES)
    return scaled.select(
        "symbol", "seq_no", "bar_id", "bar_time", "close_price", "scaled_target"
    )


def fit_minmax_scalers(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Fit and save each symbol's scaler, to scale inputs and unscale predictions later."""
    scalers = fit_scalers(
        read_input(spark, data_dir, "price_bars"), ["symbol"], "close_price"
    )
    return SnapshotTable(
        spark, resolve_output_dir(spark, output_dir), "scalers"
    ).replace(scalers)


def _is_train_bar() -> Column:
    """Return whether a numbered bar is used by a training sample, as an input or a label."""
    return col("seq_no") <= WINDOW_LENGTH + split_row_count(
        col("n") - WINDOW_LENGTH, TRAIN_RATIO
    )


def scale_with_train_range(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Scale each series by the range of its training period to avoid leaking test data into the scaler."""
    numbered = with_window_measures(
        read_closes(spark, data_dir),
        CLOSE_SERIES.keys,
        CLOSE_SERIES.order,
        seq_no=group_row_number(),
        n=group_size(),
    )
    dataset = when(_is_train_bar(), "train").otherwise("test").alias("dataset")
    split = materialize(
        numbered.where(f"n >= {WINDOW_LENGTH + 2}").select(
            "symbol", "seq_no", dataset, "close_price"
        )
    )
    scalers = fit_scalers(split.where("dataset = 'train'"), ["symbol"], "close_price")
    return apply_scalers(
        split, scalers, ["symbol"], "close_price", "scaled_target"
    ).selectExpr(
        *split.columns,
        "scaled_target",
        "close_price NOT BETWEEN data_min AND data_max AS out_of_range",
    )


def sliding_price_windows(
    spark: SparkSession, data_dir: DataDir, *, length: int = WINDOW_LENGTH
) -> DataFrame:
    """Build scaled sliding windows over each symbol's full history, each labelled with the next close."""
    return scale_series(
        read_closes(spark, data_dir),
        CLOSE_SERIES,
        then=lambda scaled: sliding_windows(
            scaled, CLOSE_SERIES.keys, "scaled_target", length, keep=["bar_time"]
        ),
    )


def export_latest_windows(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    length: int = WINDOW_LENGTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each symbol's most recent scaled window as JSON Lines, ready for a prediction request."""
    windows = (
        series_tails(read_closes(spark, data_dir), CLOSE_SERIES, length)
        .where(f"n_prices >= {length}")
        .select(
            "symbol",
            expr("element_at(tail, -1).bar_id AS last_bar_id"),
            scaled_tail(CLOSE_SERIES, length).alias("sequence"),
        )
        .withColumn("sequence_json", window_to_json("sequence"))
    )
    folder = resolve_output_dir(spark, output_dir)
    return SnapshotTable(spark, folder, "latest_windows", file_format="json").replace(
        windows
    )


def scaler_mismatch_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find series that a scaler fitted on labels would unscale incorrectly.

    Prices in the first window are never labels, so a minimum or maximum there is missing from the label range.
    """
    numbered = with_window_measures(
        read_closes(spark, data_dir),
        CLOSE_SERIES.keys,
        CLOSE_SERIES.order,
        seq_no=group_row_number(),
    )
    ranges = numbered.groupBy("symbol").agg(
        expr("min(close_price) AS series_min"),
        expr("max(close_price) AS series_max"),
        expr(f"min(close_price) FILTER (WHERE seq_no > {WINDOW_LENGTH}) AS label_min"),
        expr(f"max(close_price) FILTER (WHERE seq_no > {WINDOW_LENGTH}) AS label_max"),
    )
    # Both scalers are linear, so their largest difference is at an endpoint of [0, 1].
    endpoint_errors = [
        F.abs(
            min_max_unscale(bound, "series_min", "series_max")
            - min_max_unscale(bound, "label_min", "label_max")
        )
        for bound in (lit(0.0), lit(1.0))
    ]
    return ranges.where("label_min IS NOT NULL").select(
        "*",
        expr("series_min != label_min OR series_max != label_max AS mismatch"),
        greatest(*endpoint_errors).alias("max_price_error"),
    )


def last_value_baseline_metrics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Evaluate a naive last-close forecast on each series' test period, as the baseline a model must beat."""
    numbered = with_window_measures(
        read_closes(spark, data_dir),
        CLOSE_SERIES.keys,
        CLOSE_SERIES.order,
        seq_no=group_row_number(),
        n=group_size(),
        last_close=lag_value("close_price"),
    )
    test_bars = numbered.where(f"n >= {WINDOW_LENGTH + 2}").where(~_is_train_bar())
    metrics = regression_metrics(test_bars, ["symbol"], "close_price", "last_close")
    return metrics.withColumnRenamed("n_scored", "n_test")


def series_readiness_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each config's readiness for sample preparation, with the failure reason or the sample counts."""
    config_status = readiness(
        read_input(spark, data_dir, "price_bars"),
        read_input(spark, data_dir, "series_configs"),
    )
    return config_status.select(
        "symbol", "target_column", "n_values", "status", "n_train", "n_test"
    )


def run_preparation(
    bars: DataFrame, configs: DataFrame, folder: str, schema_name: str, job: JobRun
) -> tuple[DataFrame, DataFrame]:
    """Write and publish the samples once per job run. Return the config statuses and the stored samples."""
    spark = bars.sparkSession
    config_status = SnapshotTable(spark, folder, "config_status").replace(
        readiness(bars, configs), job.job_run_id
    )
    tables = SampleTables(spark, folder)
    snapshot = tables.write(prepare_samples(bars, config_status), job.job_run_id)
    tables.publish(snapshot, schema_name)
    return config_status.withColumn(
        "data_version", lit(snapshot.number).cast("bigint")
    ), tables.read(snapshot)


def prepare_sample_tables(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    env: str = "dev",
    output_dir: str | None = None,
) -> DataFrame:
    """Build an environment's ``train_set`` and ``test_set`` tables from raw prices.

    The ``config_status`` table records why a config was skipped. Earlier snapshots are retained, and
    :meth:`SampleTables.changes` returns the row changes between any two.
    """
    job = JobRun(env)
    bars, configs = (
        read_input(spark, data_dir, name) for name in ("price_bars", "series_configs")
    )
    _, samples = run_preparation(
        bars, configs, job.folder(spark, output_dir), job.schema_name(output_dir), job
    )
    return samples.select(*SAMPLE_COLUMNS)


JOBS = (
    scan_configured_prices,
    preprocess_price_series,
    fit_minmax_scalers,
    scale_with_train_range,
    sliding_price_windows,
    export_latest_windows,
    scaler_mismatch_audit,
    last_value_baseline_metrics,
    series_readiness_report,
    prepare_sample_tables,
)
