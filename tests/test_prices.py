"""Tests for reading, cleaning, scaling and storing prices."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests import plain_models as plain
from tests.support import index_by_key
from tickloom.operators.frames import clean_series, select_target
from tickloom.operators.ordered import SeriesSpec
from tickloom.operators.risk import summarize_risk
from tickloom.plans import prices
from tickloom.sources.inputs import read_input, scan_prices


@pytest.mark.parametrize("columns", [["Close_A", "close_B"], ["Open"], ["close"]])
def test_missing_or_ambiguous_target_column_raises(spark, columns):
    with pytest.raises(ValueError, match="target"):
        select_target(spark.createDataFrame([(1.0,) * len(columns)], columns))


def test_exact_target_column_match_takes_precedence(spark):
    assert select_target(
        spark.createDataFrame([(1, 2, 3)], ["Close_A", "Close", "Close_B"])
    ).collect() == [(2,)]


def test_clean_series_raises_on_invalid_date(spark):
    with pytest.raises(PySparkException, match="2024-02-30"):
        clean_series(
            spark.createDataFrame([("2024-02-30", 1.0)], ["Date", "Close"])
        ).collect()


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json", "orc"])
def test_price_scan_excludes_end_date(spark, odd_dir, tmp_path, file_format):
    read_input(spark, odd_dir, "price_bars").write.save(
        str(tmp_path / "bars"), file_format
    )
    bars_df = scan_prices(
        spark,
        str(tmp_path / "bars"),
        ["FLAT"],
        date(2023, 11, 2),
        date(2023, 11, 4),
        file_format,
    )
    assert sorted(bar.bar_time for bar in bars_df.collect()) == [
        datetime(2023, 11, 2),
        datetime(2023, 11, 3),
    ]


def test_exported_windows_round_trip_through_json(spark, any_limits, odd_dir, tmp_path):
    exported = index_by_key(
        prices.export_latest_windows(spark, odd_dir, output_dir=str(tmp_path)), "symbol"
    )
    lines = [
        json.loads(line)
        for part in Path(tmp_path).rglob("part-*.json")
        for line in part.read_text().splitlines()
    ]
    assert index_by_key(lines, "symbol") == exported
    expected_windows = {
        symbol: bars[-60:]
        for symbol, bars in plain.price_series(odd_dir).items()
        if len(bars) >= 60
    }
    assert exported.keys() == expected_windows.keys()
    for symbol, bars in expected_windows.items():
        row = exported[symbol]
        assert (
            json.loads(row["sequence_json"])
            == row["sequence"]
            == [bar["scaled_target"] for bar in bars]
        )
        assert row["last_bar_id"] == bars[-1]["bar_id"]


def test_risk_metrics_match_known_values(spark):
    closes_df = spark.createDataFrame(
        enumerate([10.0, 11.0, 9.0, 12.0]), ["day", "close"]
    )
    metrics = summarize_risk(closes_df, SeriesSpec((), ("day",), "close")).first()
    assert (metrics.volatility, metrics.max_drawdown) == pytest.approx(
        (0.2106, 0.1818), abs=5e-5
    )
