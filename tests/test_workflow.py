"""Tests for the outputs and restart behaviour of data preparation and the scheduled workflow."""

import math
from datetime import date, datetime, timedelta

import pytest
from tests.plain_models import column
from tests.support import append_input_file, assert_same_rows, to_records
from tickloom.plans.forecasts import forecast_next_steps
from tickloom.plans.prices import prepare_sample_tables
from tickloom.plans.prices_sql import PREPARE_SAMPLE_TABLES
from tickloom.plans.samples import fit_label_scalers, sample_change_feed
from tickloom.sources.tables import SnapshotTable

START = datetime(2020, 1, 1)


def make_price_bars(symbol: str, closes: list, first_day: int = 0) -> list[dict]:
    return [
        dict(
            bar_id=day,
            symbol=symbol,
            bar_time=START + timedelta(days=day),
            close_price=close,
            fetched_at=START,
        )
        for day, close in enumerate(closes, first_day)
    ]


def config(symbol: str, **overrides) -> dict:
    date_range = dict(start_date=date(2020, 1, 1), end_date=date(2030, 1, 1))
    model_params = dict(
        target="Close", sequence_length=10, train_ratio=0.8, epochs=6, batch_size=16
    )
    return dict(symbol=symbol) | date_range | model_params | overrides


@pytest.fixture
def data_dir(spark, tmp_path):
    input_dir = tmp_path / "input"
    wave = [100 + 20 * math.sin(day / 9) for day in range(300)]
    bars = (
        make_price_bars("WAVE", [*wave, None, math.nan])
        + make_price_bars("FLAT", [7.0] * 40, 400)
        + make_price_bars("TINY", wave[:12], 500)
    )
    append_input_file(
        input_dir, "price_bars", bars + make_price_bars("ALL", wave[:30], 600)
    )
    invalid_configs = [
        config("ALL", train_ratio=1.0),
        config("NONE"),
        config("ZERO", epochs=0),
        config("ADJ", target="Adj"),
    ]
    append_input_file(
        input_dir,
        "series_configs",
        [config("WAVE"), config("FLAT"), config("TINY"), *invalid_configs],
    )
    failed_run = dict(
        run_id=1,
        symbol="WAVE",
        version=4,
        status="FAILED_REGISTRATION",
        logged_at=START,
        data_version=0,
    )
    append_input_file(
        input_dir,
        "model_runs",
        [failed_run | dict(sequence_length=10, units=1, params=[])],
    )
    return str(input_dir)


def test_preparation_publishes_train_and_test_tables_and_records_skipped_configs(
    spark, data_dir, tmp_path
):
    result = to_records(
        prepare_sample_tables(spark, data_dir, env="acc", output_dir=str(tmp_path))
    )
    for dataset in ("train", "test"):
        published_df = spark.table(f"tickloom_acc.{dataset}_set")
        assert_same_rows(
            published_df.select(*result[0]),
            [row for row in result if row["dataset"] == dataset],
        )
        assert published_df.where("update_timestamp_utc IS NULL").isEmpty()
        assert published_df.where("symbol = 'FLAT'").select(
            "data_min", "data_max"
        ).distinct().collect() == [(7.0, 7.0)]
    status_df = SnapshotTable(spark, str(tmp_path / "acc"), "config_status").read()
    statuses = dict(status_df.select("symbol", "status").collect())
    skip_reasons = {
        "ALL": "empty_split",
        "NONE": "too_short",
        "ZERO": "bad_config",
        "ADJ": "no_target",
    }
    assert statuses == skip_reasons | dict.fromkeys(["WAVE", "FLAT", "TINY"], "ready")


@pytest.mark.parametrize("job", [prepare_sample_tables])
def test_rejects_unknown_environment(spark, data_dir, job):
    with pytest.raises(ValueError, match="staging"):
        job(spark, data_dir, env="staging")
