"""Tests for shuffles, scans and other operators in the physical plans."""

import re

import pytest

from tests.support import settings
from tickloom import sizing
from tickloom.operators.quantiles import compute_baseline_profile
from tickloom.plans import forecasts, prices, questions, risk, search
from tickloom.sources.inputs import read_input


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(job) -> str:
        job(spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [prices.sliding_price_windows, risk.series_risk_summary, risk.running_drawdown],
)
def test_short_series_use_one_shuffle_and_no_python_udfs(plan_of, job):
    plan = plan_of(job)
    assert count_shuffles(plan) == 1
    assert "Python" not in plan
    assert "LessThan(close_price,Infinity)" in plan and "volume" not in plan


def test_long_series_windows_are_built_after_last_shuffle(plan_of, tight_limits):
    plan = plan_of(prices.sliding_price_windows)
    assert re.search(r"hashpartitioning\(symbol#\d+, _block", plan)
    assert not re.search(r"Exchange\nInput .*sequence#", plan)


@pytest.mark.parametrize(
    "job", [prices.sliding_price_windows, risk.rolling_window_risk]
)
def test_windowing_reshuffles_only_long_series(spark, plan_of, job):
    with settings(spark, {sizing.BLOCK_ROWS.setting: "100"}):
        tree = plan_of(job).partition("\n\n")[0]
    short, long = re.split(r"\n +\+- ", tree.partition("Union")[2], maxsplit=1)
    assert [
        (branch.count("Scan parquet"), branch.count(" Exchange"))
        for branch in (short, long)
    ] == [(1, 1), (2, 4)]


def test_validation_does_not_shuffle_request_bodies(plan_of, monkeypatch):
    monkeypatch.setattr(sizing, "SMALLEST_SPLIT_BYTES", 0)
    assert not re.search(
        r"Exchange\nInput .*body#", plan_of(forecasts.validate_prediction_requests)
    )


def test_long_series_bars_are_scanned_twice_and_shuffled_once(plan_of, tight_limits):
    plan = plan_of(prices.preprocess_price_series)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 2
    assert len(re.findall(r"\) Exchange\nInput .*close_price#", plan)) == 1


def test_large_group_baseline_values_are_scanned_twice_and_shuffled_once(
    plan_of, tight_limits
):
    def build_profile(spark, data_dir):
        values_df = read_input(spark, data_dir, "price_bars").selectExpr(
            "symbol", "double(bar_id) AS value"
        )
        return compute_baseline_profile(values_df, ["symbol"])

    plan = plan_of(build_profile)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 2
    assert len(re.findall(r"\) Exchange\nInput .*value#", plan)) == 1


def test_small_question_input_adds_one_shuffle_for_parallelism(plan_of):
    assert count_shuffles(plan_of(questions.agent_tool_traces)) == 2


def test_large_question_input_is_shuffled_only_to_deduplicate_and_ranked_once(
    plan_of, monkeypatch
):
    monkeypatch.setattr(sizing, "SMALLEST_SPLIT_BYTES", 0)
    plan = plan_of(questions.agent_tool_traces)
    assert count_shuffles(plan) == 1
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == 1


def test_scoring_all_notes_avoids_cross_join(plan_of):
    assert not re.search("Cartesian|NestedLoop", plan_of(search.score_notes_for_query))
