"""Jobs that monitor prices, samples and requests for drift."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tickloom.functions.columns import DEFAULT_TARGET
from tickloom.functions.drift import DriftPolicy
from tickloom.functions.numeric import finite_or_null, four_decimals, is_finite
from tickloom.functions.wording import DRIFT_SUMMARY, render_template
from tickloom.operators.drift import (
    DriftBaseline,
    count_buckets,
    build_drift_report,
    unpivot_features,
    compute_array_drift,
    with_psi,
)
from tickloom.operators.joins import LookupTable
from tickloom.operators.quantiles import compute_baseline_profile, approximate_quantiles
from tickloom.operators.risk import compute_returns
from tickloom.operators.serving import parse_requests
from tickloom.plans.forecasts import read_requests
from tickloom.plans.prices import CLOSE_SERIES, read_closes
from tickloom.plans.samples import current_samples
from tickloom.session import materialize, resolve_output_dir
from tickloom.sizing import repartition_if_small, estimate_task_count
from tickloom.sources.inputs import DataDir, read_input
from tickloom.sources.schemas import PRICE_FIELDS
from tickloom.sources.tables import SnapshotTable

# Bars before this date form the baseline; bars on or after it are current.
BASELINE_CUTOFF = date(2024, 1, 1)
MONTH_START = "trunc(date(bar_time), 'month')"

_DRIFT_RESULT_COLUMNS = ("n_out_of_range", "psi", "status")


def split_at_cutoff(bars: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split bars into baseline and current periods. Bars with a null ``bar_time`` are excluded from both."""
    cutoff_sql = f"TIMESTAMP_NTZ '{cutoff.isoformat()}'"
    return bars.where(f"bar_time < {cutoff_sql}"), bars.where(
        f"bar_time >= {cutoff_sql}"
    )


def _read_baseline_and_current_values(
    spark: SparkSession, data_dir: DataDir, cutoff: date, *keep: str
) -> list[DataFrame]:
    periods = split_at_cutoff(read_input(spark, data_dir, "price_bars"), cutoff)
    return [unpivot_features(period, PRICE_FIELDS, keep) for period in periods]


def _fill_missing_features(
    groups: DataFrame, features: Sequence[str], report: DataFrame
) -> DataFrame:
    """Add ``no_data`` rows for the groups and features that have no values in either period."""
    expected = groups.withColumn("feature", explode(lit(list(features))))
    full_report = expected.join(report, expected.columns, "left")
    return full_report.fillna({"n_baseline": 0, "n_current": 0, "status": "no_data"})


def get_price_baseline(
    before: DataFrame,
    features: Sequence[str],
    policy: DriftPolicy,
    baseline_dir: str | None = None,
) -> DriftBaseline:
    """Load each symbol's baseline from ``baseline_dir`` if given, otherwise compute it from the bars in ``before``."""
    if baseline_dir is None:
        return DriftBaseline.of(
            unpivot_features(before, features, ["symbol"]),
            ["symbol", "feature"],
            policy,
        )
    saved_edges = SnapshotTable(
        before.sparkSession, baseline_dir, "baseline_edges"
    ).read()
    return DriftBaseline.saved(
        saved_edges.where(col("feature").isin(*features)), ["symbol", "feature"], policy
    )


def price_drift_report(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    features: Sequence[str] = PRICE_FIELDS,
    cutoff: date = BASELINE_CUTOFF,
    policy: DriftPolicy = DriftPolicy(),
    baseline_dir: str | None = None,
) -> DataFrame:
    """Classify drift from the baseline in each symbol's price and volume features as ok, warning or critical.

    If ``baseline_dir`` is given, use the baseline that ``baseline_quantile_edges`` saved there.
    """
    bars = read_input(spark, data_dir, "price_bars")
    baseline_bars, current_bars = split_at_cutoff(bars, cutoff)
    report = get_price_baseline(baseline_bars, features, policy, baseline_dir).compare(
        unpivot_features(current_bars, features, ["symbol"])
    )
    report = _fill_missing_features(bars.select("symbol").distinct(), features, report)
    return report.select(
        "symbol", "feature", "n_baseline", "n_current", *_DRIFT_RESULT_COLUMNS
    )


def market_wide_drift(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    features: Sequence[str] = PRICE_FIELDS,
    cutoff: date = BASELINE_CUTOFF,
    policy: DriftPolicy = DriftPolicy(),
) -> DataFrame:
    """Compute the exact drift of each feature, pooled across all symbols."""
    report = build_drift_report(
        *split_at_cutoff(read_input(spark, data_dir, "price_bars"), cutoff),
        features,
        policy=policy,
    )
    report = _fill_missing_features(
        spark.range(1, numPartitions=1).select(), features, report
    )
    return report.selectExpr(
        "feature",
        "n_baseline",
        "n_current",
        "coalesce(edges, array()) AS edges",
        *_DRIFT_RESULT_COLUMNS,
    )


def baseline_quantile_edges(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    cutoff: date = BASELINE_CUTOFF,
    policy: DriftPolicy = DriftPolicy(),
    output_dir: str | None = None,
) -> DataFrame:
    """Compute and save the exact decile edges of each symbol's baseline.

    Later checks can reuse the saved ``baseline_edges`` table by passing ``output_dir`` as their ``baseline_dir``.
    """
    baseline_values, _ = _read_baseline_and_current_values(
        spark, data_dir, cutoff, "symbol"
    )
    table = SnapshotTable(
        spark, resolve_output_dir(spark, output_dir), "baseline_edges"
    )
    return (
        table.replace(
            compute_baseline_profile(baseline_values, ["symbol", "feature"], policy)
        )
        .selectExpr(
            "symbol", "feature", "n_baseline", "posexplode(edges) AS (at, edge)"
        )
        .selectExpr("symbol", "feature", "at + 1 AS edge_no", "edge", "n_baseline")
    )


def drift_bucket_histogram(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    cutoff: date = BASELINE_CUTOFF,
    policy: DriftPolicy = DriftPolicy(),
    baseline_dir: str | None = None,
) -> DataFrame:
    """Return baseline and current counts per bucket, to show where a distribution shifted."""
    baseline_bars, current_bars = split_at_cutoff(
        read_input(spark, data_dir, "price_bars"), cutoff
    )
    return (
        get_price_baseline(baseline_bars, PRICE_FIELDS, policy, baseline_dir)
        .compare(unpivot_features(current_bars, PRICE_FIELDS, ["symbol"]))
        .selectExpr("*", "posexplode(slice(edges, 2, size(edges))) AS (at, upper_edge)")
        .selectExpr(
            "symbol",
            "feature",
            "at + 1 AS bucket_no",
            "edges[at] AS lower_edge",
            "upper_edge",
            "baseline_counts[at] AS n_baseline",
            "coalesce(current_counts[at], 0) AS n_current",
        )
    )


def monthly_return_drift(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    cutoff: date = BASELINE_CUTOFF,
    policy: DriftPolicy = DriftPolicy(),
) -> DataFrame:
    """Detect regime changes by comparing each month's returns with the symbol's baseline returns."""
    returns = compute_returns(
        read_closes(spark, data_dir).where("bar_time IS NOT NULL"), CLOSE_SERIES
    )
    values = returns.selectExpr("symbol", "bar_time", "simple_return AS value").where(
        is_finite("value")
    )
    baseline_values, current_values = split_at_cutoff(materialize(values), cutoff)
    baseline = DriftBaseline.of(baseline_values, ["symbol"], policy)
    monthly_counts = baseline.count(
        current_values.withColumn("month_start", expr(MONTH_START)), ["month_start"]
    )
    return baseline.judge(monthly_counts).select(
        "symbol", "month_start", "n_current", *_DRIFT_RESULT_COLUMNS
    )


def drift_check_summaries(
    spark: SparkSession, data_dir: DataDir, *, policy: DriftPolicy = DriftPolicy()
) -> DataFrame:
    """Check each submitted pair of price lists for drift, and render a text summary."""
    checks = repartition_if_small(
        read_input(spark, data_dir, "drift_checks"), "check_id"
    )
    summary = render_template(
        DRIFT_SUMMARY, feature=lit(DEFAULT_TARGET), psi=four_decimals("psi")
    )
    return compute_array_drift(
        checks, "reference_values", "current_values", policy
    ).select(
        "check_id",
        "psi",
        "status",
        when(col("psi").isNotNull(), summary).alias("summary"),
    )


def compute_label_drift(
    samples: DataFrame, policy: DriftPolicy = DriftPolicy()
) -> DataFrame:
    """Compute the drift of each snapshot's test labels against its train labels."""
    snapshot_keys = ["symbol", "data_version"]
    labels = samples.selectExpr(*snapshot_keys, "dataset", "target AS value")
    baseline = DriftBaseline.of(
        labels.where("dataset = 'train'"), snapshot_keys, policy
    )
    report = baseline.compare(labels.where("dataset = 'test'"))
    return report.select(
        *snapshot_keys, "n_baseline", "n_current", *_DRIFT_RESULT_COLUMNS
    )


def sample_drift_report(
    spark: SparkSession, data_dir: DataDir, *, policy: DriftPolicy = DriftPolicy()
) -> DataFrame:
    """Check each symbol's stored test labels for drift against its train labels."""
    samples = current_samples(spark, data_dir).select(
        "symbol", "data_version", "dataset", "target"
    )
    return compute_label_drift(materialize(samples), policy)


def request_input_drift(
    spark: SparkSession, data_dir: DataDir, *, policy: DriftPolicy = DriftPolicy()
) -> DataFrame:
    """Check prediction request sequences for drift against each symbol's train labels."""
    train_labels = (
        current_samples(spark, data_dir)
        .where("dataset = 'train'")
        .selectExpr("symbol", "target AS value")
    )
    baseline = DriftBaseline.of(materialize(train_labels), ["symbol"], policy)
    request_values = parse_requests(read_requests(spark, data_dir)).selectExpr(
        "symbol", "explode(flatten(sequences)) AS value"
    )
    return baseline.judge(baseline.count(request_values)).select(
        "symbol", "n_baseline", "n_current", *_DRIFT_RESULT_COLUMNS
    )


def _compute_approximate_baselines(
    spark: SparkSession,
    data_dir: DataDir,
    cutoff: date,
    policy: DriftPolicy,
    *keys: str,
) -> DataFrame:
    """Compute ``n_baseline`` and the policy's approximate quantiles (``deciles``) per group and feature with a baseline."""
    baseline_bars, _ = split_at_cutoff(
        read_input(spark, data_dir, "price_bars"), cutoff
    )
    values = baseline_bars.select(
        *keys,
        *(
            finite_or_null(col(name).cast("double")).alias(name)
            for name in PRICE_FIELDS
        ),
    )
    sketches = [
        struct(
            lit(name).alias("feature"),
            count(name).alias("n_baseline"),
            approximate_quantiles(name, policy).alias("deciles"),
        )
        for name in PRICE_FIELDS
    ]
    # A hot key produces one sketch per input partition, all merged in a single task, so limit the partition count.
    aggregated = (
        values.coalesce(4 * estimate_task_count(values))
        .groupBy(*keys)
        .agg(array(*sketches).alias("sketches"))
    )
    return aggregated.select(*keys, inline("sketches")).where("n_baseline > 0")


def approx_quantile_edges(
    spark: SparkSession, data_dir: DataDir, *, cutoff: date = BASELINE_CUTOFF
) -> DataFrame:
    """Approximate each symbol's baseline deciles in one pass, with a rank error below 0.1%."""
    return (
        _compute_approximate_baselines(spark, data_dir, cutoff, DriftPolicy(), "symbol")
        .selectExpr("*", "posexplode(deciles) AS (decile, edge)")
        .select("symbol", "feature", "decile", "n_baseline", "edge")
    )


def approx_market_drift(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    cutoff: date = BASELINE_CUTOFF,
    policy: DriftPolicy = DriftPolicy(),
) -> DataFrame:
    """Compute drift pooled across all symbols, with approximate edges and exact counts. Raw values are not shuffled."""
    baselines = _compute_approximate_baselines(
        spark, data_dir, cutoff, policy
    ).withColumn("edges", array_distinct("deciles"))
    edges = LookupTable(baselines, ["feature"])
    periods = _read_baseline_and_current_values(spark, data_dir, cutoff)
    baseline_counts, current_counts = (
        count_buckets(edges.attach(period), ["feature"], policy) for period in periods
    )
    baseline_profile = edges.table.join(
        baseline_counts.selectExpr("feature", "current_counts AS baseline_counts"),
        "feature",
    )
    return with_psi(baseline_profile.join(current_counts, "feature"), policy).select(
        "feature", "n_baseline", "n_current", "deciles", "psi", "status"
    )


JOBS = (
    price_drift_report,
    market_wide_drift,
    baseline_quantile_edges,
    drift_bucket_histogram,
    monthly_return_drift,
    drift_check_summaries,
    sample_drift_report,
    request_input_drift,
    approx_quantile_edges,
    approx_market_drift,
)
