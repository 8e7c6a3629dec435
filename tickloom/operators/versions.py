"""Model versioning over a table of training runs: alias resolution, deployment checks and rollbacks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, min_by, size, when

from tickloom.functions.numeric import all_finite
from tickloom.kernels.lstm import weight_count
from tickloom.operators.joins import join_lookup
from tickloom.operators.ordered import (
    group_max,
    group_row_number,
    running_max,
    with_window_measures,
    top_k_per_group,
)

# The columns that identify a run.
RUN_KEYS = ["symbol", "run_id"]

_DEPLOYMENT_CHECK_SQL = """CASE
    WHEN run_id IS NULL THEN 'no_model'
    WHEN loadable IS NOT TRUE THEN 'unloadable'
    WHEN model_window != sequence_length THEN 'window_mismatch'
    ELSE 'ok' END"""


def is_loadable() -> Column:
    """Return whether a run's weights are complete and finite."""
    expected_size = weight_count(col("units").cast("double"))
    has_valid_shape = expr("units > 0 AND sequence_length > 0") & (
        size("weights") == expected_size
    )
    return when(has_valid_shape, all_finite("weights")).otherwise(False)


def get_ready_versions(runs: DataFrame) -> DataFrame:
    """Return the runs eligible for the latest-model alias."""
    return runs.where("status = 'READY' AND version IS NOT NULL")


def _latest_first_order() -> list[Column]:
    return [desc("version"), desc("run_id")]


def get_latest_models(runs: DataFrame) -> DataFrame:
    """Return each symbol's latest ready version with a ``loadable`` flag. No quality gate is applied."""
    ready_runs = get_ready_versions(runs).withColumn("loadable", is_loadable())
    return top_k_per_group(ready_runs, ["symbol"], _latest_first_order(), 1)


def get_serving_models(runs: DataFrame) -> DataFrame:
    """Return each symbol's latest model if it is loadable, with no fallback to an older version."""
    return (
        get_latest_models(runs)
        .where("loadable")
        .select(*RUN_KEYS, "version", "sequence_length", "units", "weights")
    )


def resolve_aliases(runs: DataFrame) -> DataFrame:
    """Return each symbol's latest model, the ``previous_version`` to roll back to, and ``n_ready``."""
    ready_runs = get_ready_versions(runs).select(
        *RUN_KEYS, "version", "logged_at", "data_version"
    )
    latest_two = top_k_per_group(
        ready_runs, ["symbol"], _latest_first_order(), 2, "recency"
    )
    return (
        latest_two.groupBy("symbol")
        .agg(
            *(min_by(name, "recency").alias(name) for name in ready_runs.columns[1:]),
            expr("max(version) FILTER (WHERE recency = 2) AS previous_version"),
        )
        .join(ready_runs.groupBy("symbol").agg(count("*").alias("n_ready")), "symbol")
    )


def check_deployment(
    configs: DataFrame, aliases: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the run that each config's alias points to and the ``outcome`` of its deployment check."""
    resolved = aliases.select(*RUN_KEYS, "version").join(
        _select_check_columns(runs).drop("version"), RUN_KEYS, "left"
    )
    return configs.join(resolved, "symbol", "left").selectExpr(
        *RUN_KEYS, "version", f"{_DEPLOYMENT_CHECK_SQL} AS outcome"
    )


def _select_check_columns(runs: DataFrame) -> DataFrame:
    return runs.select(
        *RUN_KEYS,
        "version",
        col("sequence_length").alias("model_window"),
        is_loadable().alias("loadable"),
    )


def plan_rollbacks(
    configs: DataFrame,
    aliases: DataFrame,
    runs: DataFrame,
    requested_symbols: Sequence[str] = (),
) -> DataFrame:
    """Return each alias's deployment check result, the ``action`` to take, its ``reason``, and the target run.

    The target is the latest run at or before the current one that passes the check. For ``requested_symbols``, it
    is the run immediately before the current one. If there is no such run, the alias is unchanged.
    """
    current_aliases = aliases.selectExpr(
        "symbol", "run_id AS from_run_id", "version AS from_version"
    )
    current_aliases = current_aliases.join(
        configs.select("symbol", "sequence_length"), "symbol", "left"
    )
    return (
        join_lookup(
            _select_check_columns(get_ready_versions(runs)), current_aliases, ["symbol"]
        )
        .where("(version, run_id) <= (from_version, from_run_id)")
        .withColumns(
            {
                "checked": expr(_DEPLOYMENT_CHECK_SQL),
                "requested": col("symbol").isin(list(requested_symbols)),
            }
        )
        .groupBy("symbol", "from_run_id", "from_version", "requested")
        .agg(
            expr("max(checked) FILTER (WHERE run_id = from_run_id) AS from_check"),
            expr(
                "max((version, run_id)) FILTER (WHERE if(requested, run_id != from_run_id, checked = 'ok')) AS best"
            ),
        )
        .selectExpr(
            "symbol",
            "from_run_id",
            "from_version",
            "from_check",
            "if(best IS NULL, 'no_fallback', if(best.run_id = from_run_id, 'kept', 'rolled_back')) AS action",
            "coalesce(best.run_id, from_run_id) AS to_run_id",
            "coalesce(best.version, from_version) AS to_version",
            "if(requested, 'requested', from_check) AS reason",
        )
    )


def assign_next_versions(
    new_runs: DataFrame, runs: DataFrame, order_col: str = "logged_at"
) -> DataFrame:
    """Assign versions to ``new_runs`` in ``order_col`` order, continuing from each symbol's highest in ``runs``."""
    max_versions = runs.groupBy("symbol").agg(F.max("version").alias("highest"))
    numbered = with_window_measures(
        new_runs, ["symbol"], [order_col, "run_id"], number=group_row_number()
    )
    return (
        join_lookup(numbered, max_versions, ["symbol"], "left")
        .withColumn("version", expr("coalesce(highest, 0) + number"))
        .drop("highest", "number")
    )


def resolve_alias_as_of(
    events: DataFrame, runs: DataFrame, event_id_col: str, time_col: str
) -> DataFrame:
    """Add the alias's ``run_id`` and ``version`` as of each event, and whether that run is ``superseded``.

    This as-of join unions runs and events into one timeline per symbol to avoid joining each event to every run.
    """
    releases = get_ready_versions(runs).selectExpr(
        "symbol", f"logged_at AS {time_col}", "struct(version, run_id) AS _release"
    )
    timeline = events.unionByName(releases, allowMissingColumns=True)
    # Events have a null _release, so they sort after releases with the same timestamp.
    resolved = with_window_measures(
        timeline,
        ["symbol"],
        [time_col, "_release", event_id_col],
        _held=running_max("_release"),
        _latest=group_max("_release"),
    )
    return resolved.where("_release IS NULL").selectExpr(
        *events.columns,
        "_held.run_id AS run_id",
        "_held.version AS version",
        "_held != _latest AS superseded",
    )
