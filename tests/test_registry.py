"""Tests for model run registration, alias updates and deployment validation."""

import pytest

from tests import plain_models as plain
from tests.support import append_input_file, read_input_table, index_by_key, to_records
from tickloom.functions.governance import missing_tags
from tickloom.plans.registry import (
    DeploymentError,
    open_registry,
    register_model_runs,
    validate_deployed_models,
)
from tickloom.sources.tables import SnapshotTable


def test_loadable_runs_are_versioned_and_tagged_idempotently(
    spark, any_limits, odd_dir, tmp_path
):
    default_tags = ("unknown", "medium", "local")
    for _ in range(2):
        assert sorted(
            register_model_runs(spark, odd_dir, output_dir=str(tmp_path)).collect()
        ) == [
            (
                4,
                "WAVE",
                11,
                True,
                *default_tags,
                "true",
                "regression",
                "7",
                '{"mae":1.5,"rmse":2.0}',
            ),
            (5, "WAVE", 10, False, *default_tags, "false", "regression", "7", "{}"),
        ]
    registry = open_registry(spark, odd_dir, str(tmp_path))
    stored_runs = to_records(
        registry.versions.read().withColumn("missing", missing_tags())
    )
    assert [
        (run["status"], len(run["weights"]), run["missing"]) for run in stored_runs
    ] == [("READY", 26, [])] * 2
    alias = index_by_key(registry.aliases.read(), "symbol")["WAVE"]
    assert (alias["run_id"], alias["version"], alias["previous_version"]) == (4, 11, 10)


def test_versions_are_assigned_per_symbol_in_logging_order(spark, small_dir):
    runs = read_input_table(small_dir, "model_runs").sort_by(
        [("logged_at", "ascending"), ("run_id", "ascending")]
    )
    next_versions, expected = {}, {}
    for run in runs.to_pylist():
        if run["version"] is None and plain.loads(run):
            expected[run["run_id"]] = next_versions.get(
                run["symbol"]
            ) or plain.next_version(small_dir, run["symbol"])
            next_versions[run["symbol"]] = expected[run["run_id"]] + 1
    assert expected
    assert (
        dict(
            register_model_runs(spark, small_dir).select("run_id", "version").collect()
        )
        == expected
    )


def test_alias_moves_to_candidate_after_approval(spark, odd_dir, tmp_path):
    registry = open_registry(spark, odd_dir, str(tmp_path))
    registry.hold_for_approval(registry.earlier_runs.where("run_id = 5"))
    assert index_by_key(registry.refresh_aliases(), "symbol")["WAVE"]["run_id"] == 2
    registry.register(registry.candidates.read())
    assert index_by_key(registry.aliases.read(), "symbol")["WAVE"]["run_id"] == 5


def test_deployment_fails_when_any_symbol_is_unservable(spark, odd_dir, tmp_path):
    with pytest.raises(DeploymentError, match="7 of 9"):
        validate_deployed_models(spark, odd_dir, strict=True, output_dir=str(tmp_path))
    assert SnapshotTable(
        spark, str(tmp_path), "deployment_verdict"
    ).read().collect() == [(9, 7, False)]


def test_deployment_passes_when_all_symbols_are_servable(spark, odd_dir, tmp_path):
    append_input_file(tmp_path, "model_runs", read_input_table(odd_dir, "model_runs"))
    append_input_file(
        tmp_path, "series_configs", read_input_table(odd_dir, "series_configs")[:1]
    )
    assert validate_deployed_models(spark, str(tmp_path), strict=True).collect() == [
        ("WAVE", 2, 2, "ok")
    ]
