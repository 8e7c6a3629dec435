"""Check quantile edges and the population stability index (PSI) against NumPy and known values."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import count, spark_partition_id

from tests.support import append_input_file, index_by_key, run_sql, runs, settings
from tickloom.functions.drift import DriftPolicy
from tickloom.operators import quantiles
from tickloom.operators.drift import (
    DriftBaseline,
    build_drift_report,
    compute_array_drift,
)
from tickloom.operators.quantiles import compute_baseline_profile
from tickloom.plans import drift
from tickloom.plans.drift_sql import FEATURES_CTES
from tickloom.sizing import BLOCK_ROWS, BROADCAST_BYTES

TEENS = list(range(10, 20))
THIRTIES = list(range(30, 40))


def reference_psi(baseline, current, edges) -> float:
    b, c = (np.histogram(values, edges)[0] for values in (baseline, current))
    b, c = (np.clip(counts / (counts.sum() or 1), 1e-6, None) for counts in (b, c))
    return (c - b) @ np.log(c / b)


def assert_near_deciles(deciles, values) -> None:
    values = np.array(values)
    assert deciles == sorted(deciles) and (deciles[0], deciles[10]) == (
        values.min(),
        values.max(),
    )
    for decile, edge in enumerate(deciles):
        assert (values < edge).sum() <= (decile / 10 + 0.001) * len(values) + 1
        assert (values <= edge).sum() >= (decile / 10 - 0.001) * len(values) - 1


@pytest.mark.parametrize(
    "before, now, buckets, psi, status, n_out_of_range",
    [
        (TEENS, TEENS, 10, 0, "ok", 0),
        (TEENS, THIRTIES, 10, 11.512810, "critical", 10),
        (TEENS, TEENS[:5], 10, 6.102979, "critical", 0),
        (TEENS, TEENS + THIRTIES, 10, 0, "ok", 10),
        (TEENS, [10] * 7 + [19] * 3, 2, 0.169460, "warning", 0),
        ([5, 5, 5], [5, 9], 10, 0, "ok", 1),
        (TEENS, [None], 10, None, "no_data", None),
    ],
)
def test_table_and_array_drift_match_known_values(
    spark, before, now, buckets, psi, status, n_out_of_range
):
    policy = DriftPolicy(buckets)
    tables = (
        spark.createDataFrame(zip(values), "Close bigint") for values in (before, now)
    )
    arrays_df = spark.createDataFrame(
        [(before, now)], "before array<bigint>, now array<bigint>"
    )
    for report in (
        build_drift_report(*tables, ["Close"], policy=policy),
        compute_array_drift(arrays_df, "before", "now", policy),
    ):
        (row,) = report.collect()
        assert (row.psi, row.status, row.n_out_of_range) == (
            pytest.approx(psi, abs=1e-6),
            status,
            n_out_of_range,
        )


def test_drift_report_rejects_missing_feature_column(spark):
    with pytest.raises(ValueError, match="volume"):
        build_drift_report(
            spark.sql("SELECT 1 AS close, 2 AS volume"),
            spark.sql("SELECT 1 AS close"),
            ["close", "volume"],
        )


def test_drift_policy_rejects_single_bucket():
    with pytest.raises(ValueError):
        DriftPolicy(buckets=1)


@pytest.mark.parametrize("buckets", [3, 10])
def test_edges_and_counts_match_numpy_exactly(spark, any_limits, buckets):
    rng = np.random.default_rng(5)
    groups = {f"short{n}": rng.normal(size=n).round(1) for n in range(1, 35)}
    groups["long"] = rng.lognormal(size=5_001)
    groups["tied"] = np.concatenate([np.full(2_000, 0.3), rng.random(1_000).round(2)])
    groups["constant"] = np.full(900, 7.0)
    values = spark.createDataFrame(
        [(key, x) for key, xs in groups.items() for x in xs.tolist()], ["key", "value"]
    )
    profiles = index_by_key(
        compute_baseline_profile(values, ["key"], DriftPolicy(buckets)), "key"
    )
    for key, xs in groups.items():
        edges = sorted(set(np.quantile(xs, np.linspace(0, 1, buckets + 1))))
        counts = np.histogram(xs, edges)[0].tolist() if len(edges) > 1 else [len(xs)]
        assert profiles[key]["edges"] == edges
        assert profiles[key]["baseline_counts"] == counts + [0] * (
            buckets - len(counts)
        )


@pytest.fixture
def most_ranked(spark, monkeypatch):
    """Record the maximum number of values sorted by one task in each ranking call, with a block size of 100."""

    def ranked_spy(*args, **kwargs):
        ranked_df = original_ranked(*args, **kwargs)
        task_counts = (
            ranked_df.withColumn("task", spark_partition_id())
            .groupBy("task")
            .agg(count("past").alias("n"))
        )
        max_task_sizes.append(max(row.n for row in task_counts.collect()))
        return ranked_df

    max_task_sizes = []
    original_ranked = quantiles._ranked
    monkeypatch.setattr(quantiles, "_ranked", ranked_spy)
    with settings(spark, {BLOCK_ROWS.setting: "100"}):
        yield max_task_sizes


@pytest.mark.parametrize(
    "key, value",
    [("id % 2000", "id"), ("greatest(id % 2000, 200)", "if(key = 200, 7, id)")],
    ids=["short_groups", "a_long_tie"],
)
def test_ranking_keeps_partition_sizes_bounded(spark, most_ranked, key, value):
    values = (
        spark.range(40_000)
        .selectExpr("id", f"{key} AS key")
        .selectExpr("key", f"double({value}) AS value")
    )
    assert (
        sum(
            row.n_baseline
            for row in compute_baseline_profile(values, ["key"]).collect()
        )
        == 40_000
    )
    assert max(most_ranked) < 2_000


def test_drift_histogram_keeps_ranking_partition_sizes_bounded(
    spark, most_ranked, tmp_path
):
    symbols = [f"S{max(i % 2000, 200)}" for i in range(40_000)]
    bars = [
        dict(symbol=symbol, bar_time=datetime(2020, 1, 1), volume=i)
        for i, symbol in enumerate(symbols)
    ]
    append_input_file(tmp_path, "price_bars", bars)
    assert (
        sum(
            row.n_baseline
            for row in drift.drift_bucket_histogram(spark, str(tmp_path)).collect()
        )
        == 40_000
    )
    assert max(most_ranked) < 2_000


@pytest.mark.parametrize(
    "key", ["id % 2000", "greatest(id % 2000, 200)"], ids=["even_groups", "a_hot_group"]
)
def test_baseline_join_keeps_partition_sizes_bounded_without_broadcast(spark, key):
    profile = spark.range(2_000).selectExpr("id AS key", "array(0D, 1e6) AS edges")
    values = spark.range(40_000).selectExpr(f"{key} AS key", "double(id) AS value")
    with settings(spark, {BLOCK_ROWS.setting: "100", BROADCAST_BYTES.setting: "0"}):
        joined = DriftBaseline(profile, ["key"]).profile.attach(values)
        partition_sizes = [
            n
            for _, n in joined.groupBy(spark_partition_id())
            .agg(count("edges"))
            .collect()
        ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 2_000


def load_values_by_key(cte_name: str, data_dir: str, *keys: str) -> dict:
    sql = f"WITH {FEATURES_CTES} SELECT {', '.join(keys)}, list(value) AS xs FROM {cte_name} GROUP BY ALL"
    return {
        key: row["xs"]
        for key, row in index_by_key(run_sql(sql, data_dir), *keys).items()
    }


@runs(drift.approx_quantile_edges)
def test_approx_deciles_are_within_rank_error(run):
    edges = index_by_key(run.rows, "symbol", "feature", "decile")
    baselines = load_values_by_key("before", run.data_dir, "symbol", "feature")
    assert len(edges) == 11 * len(baselines)
    for group, values in baselines.items():
        rows = [edges[*group, decile] for decile in range(11)]
        assert {row["n_baseline"] for row in rows} == {len(values)}
        assert_near_deciles([row["edge"] for row in rows], values)


@runs(drift.approx_market_drift)
def test_approx_market_drift_counts_every_value(run):
    baseline = load_values_by_key("before", run.data_dir, "feature")
    current = load_values_by_key("now", run.data_dir, "feature")
    report = index_by_key(run.rows, "feature")
    assert report.keys() == baseline.keys() & current.keys()
    for feature, row in report.items():
        assert_near_deciles(row["deciles"], baseline[feature])
        assert (row["n_baseline"], row["n_current"]) == (
            len(baseline[feature]),
            len(current[feature]),
        )
        assert row["psi"] == pytest.approx(
            reference_psi(
                baseline[feature], current[feature], sorted(set(row["deciles"]))
            )
        )
