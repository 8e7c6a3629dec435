"""Jobs that maintain and audit the model registry."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickloom.functions.governance import missing_tags
from tickloom.operators.joins import join_lookup
from tickloom.operators.versions import (
    RUN_KEYS,
    resolve_alias_as_of,
    check_deployment,
    is_loadable,
)
from tickloom.session import materialize, resolve_output_dir
from tickloom.sources.inputs import DataDir, get_table_override, read_input
from tickloom.sources.registry import ModelRegistry
from tickloom.sources.tables import SnapshotTable

log = logging.getLogger(__name__)

_SNAPSHOT_KEYS = ["symbol", "data_version"]
_REPORTED_TAGS = (
    "owner",
    "risk_level",
    "git_sha",
    "fairness_checked",
    "model_type",
    "training_data_version",
)


class DeploymentError(RuntimeError):
    """Raised when a configured symbol has no servable model."""


def open_registry(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None
) -> ModelRegistry:
    """Open the registry under ``output_dir``, seeded with the existing runs in ``data_dir``."""
    return ModelRegistry(
        read_input(spark, data_dir, "model_runs"), resolve_output_dir(spark, output_dir)
    )


def register_model_runs(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Register each loadable, unregistered run with the next version number and its governance tags."""
    registry = open_registry(spark, data_dir, output_dir)
    unregistered_runs = registry.earlier_runs.where("version IS NULL")
    registry.register(unregistered_runs.where(is_loadable()))
    aliased_runs = registry.aliases.read().selectExpr(*RUN_KEYS, "true AS aliased")
    return (
        registry.versions.read()
        .join(unregistered_runs, RUN_KEYS, "left_semi")
        .join(aliased_runs, RUN_KEYS, "left")
        .selectExpr(
            "run_id",
            "symbol",
            "version",
            "aliased IS TRUE AS is_latest",
            *(f"tags['{name}'] AS {name}" for name in _REPORTED_TAGS),
            "tags['metrics'] AS metrics_json",
        )
    )


def latest_model_versions(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Refresh each symbol's stored latest-model alias and rollback target, preserving existing rollbacks."""
    return (
        open_registry(spark, data_dir, output_dir)
        .refresh_aliases()
        .drop("newest_run_id")
    )


def validate_deployed_models(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Check that each configured symbol's latest model exists, loads and matches the configured window length.

    The overall result is logged and written to ``deployment_verdict``. With ``strict``, a failed
    check raises :class:`DeploymentError` to block the release.
    """
    output_path = resolve_output_dir(spark, output_dir)
    registry = open_registry(spark, data_dir, output_path)
    configs = read_input(spark, data_dir, "series_configs")
    aliases = (
        get_table_override(data_dir, "aliased_runs") or registry.refresh_aliases
    )()
    checks = materialize(check_deployment(configs, aliases, registry.runs()))
    check_counts = checks.selectExpr(
        "count(1) AS n_configs", "count_if(outcome != 'ok') AS n_failed"
    )
    summary = check_counts.selectExpr("*", "n_failed = 0 AS passed")
    n_configs, n_failed, passed = (
        SnapshotTable(spark, output_path, "deployment_verdict").replace(summary).first()
    )
    message = f"Deployment check {'passed' if passed else 'failed'}: {n_failed} of {n_configs} symbols can't be served"
    log.log(logging.INFO if passed else logging.WARNING, message)
    if strict and not passed:
        raise DeploymentError(message)
    return checks


def _read_train_samples(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_input(spark, data_dir, "stored_samples").where("dataset = 'train'")


def governance_tag_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check that every registered version has the required tags and that its training data still exists."""
    train_counts = _read_train_samples(spark, data_dir).groupBy(_SNAPSHOT_KEYS).count()
    versions = read_input(spark, data_dir, "model_runs").where("version IS NOT NULL")
    return (
        join_lookup(
            versions.withColumn("missing_tags", missing_tags()),
            train_counts,
            _SNAPSHOT_KEYS,
            "left",
        )
        .selectExpr(
            "run_id",
            "symbol",
            "version",
            "missing_tags",
            "coalesce(count, 0) AS n_train_rows",
        )
        .withColumn("compliant", expr("size(missing_tags) = 0 AND n_train_rows > 0"))
    )


def model_version_at_request(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Resolve the latest-model alias to a version as of each request's arrival time, for auditing."""
    requests = read_input(spark, data_dir, "predict_requests").drop("body").distinct()
    return resolve_alias_as_of(
        materialize(requests),
        read_input(spark, data_dir, "model_runs"),
        "request_id",
        "received_at",
    )


JOBS = (
    register_model_runs,
    latest_model_versions,
    validate_deployed_models,
    governance_tag_audit,
    model_version_at_request,
)
