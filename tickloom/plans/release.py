"""Jobs that promote and roll back the model served for each symbol."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tickloom.operators.ordered import top_k_per_group
from tickloom.operators.versions import (
    RUN_KEYS,
    is_loadable,
    plan_rollbacks,
    get_ready_versions,
)
from tickloom.plans.forecasts import answer_requests, read_serving_models
from tickloom.plans.registry import open_registry
from tickloom.session import materialize, resolve_output_dir
from tickloom.sources.inputs import DataDir, read_input
from tickloom.sources.tables import upsert_by_key

_PROMOTION_OUTCOME_SQL = """CASE
    WHEN approved IS NULL THEN 'pending'
    WHEN NOT approved THEN 'rejected'
    WHEN NOT loadable THEN 'unloadable'
    ELSE 'promoted' END"""


def promote_model_candidates(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Register the loadable candidates whose latest decision is an approval, and update their aliases.

    Candidates are runs without a version. If ``output_dir`` is an environment directory, they also include
    runs staged there by retraining. Pending candidates stay in ``model_candidates``. Registration is
    idempotent across reruns.
    """
    registry = open_registry(spark, data_dir, output_dir)
    candidates = registry.earlier_runs.where("version IS NULL")
    if registry.candidates.exists():
        candidates = upsert_by_key(*RUN_KEYS)(registry.candidates.read(), candidates)
    decisions = read_input(spark, data_dir, "model_approvals").where(
        "approved IS NOT NULL"
    )
    latest_decisions = top_k_per_group(
        decisions, RUN_KEYS, [desc("decided_at"), desc("approval_id")], 1
    )
    candidate_outcomes = materialize(
        candidates.withColumn("loadable", is_loadable())
        .join(latest_decisions, RUN_KEYS, "left")
        .withColumn("outcome", expr(_PROMOTION_OUTCOME_SQL))
    )
    registry.hold_for_approval(candidate_outcomes.where("outcome = 'pending'"))
    promoted_runs = candidate_outcomes.where("outcome = 'promoted'")
    registry.register(promoted_runs, order="decided_at")

    promoted_versions = (
        registry.runs()
        .select(*RUN_KEYS, "version")
        .join(promoted_runs, RUN_KEYS, "left_semi")
    )
    existing_versions = get_ready_versions(registry.runs()).join(
        promoted_runs, RUN_KEYS, "left_anti"
    )
    return (
        candidate_outcomes.drop("version")
        .join(promoted_versions, RUN_KEYS, "left")
        .join(
            existing_versions.groupBy("symbol").agg(
                F.max("version").alias("alias_before")
            ),
            "symbol",
            "left",
        )
        .join(
            promoted_versions.groupBy("symbol").agg(F.max("version").alias("highest")),
            "symbol",
            "left",
        )
        .selectExpr(
            "run_id",
            "symbol",
            "approval_id",
            "decided_at",
            "outcome",
            "version",
            "alias_before",
            "coalesce(highest, alias_before) AS alias_after",
        )
    )


def rollback_model_aliases(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    symbols: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Roll back each alias whose model can't be served to the most recent earlier servable version.

    Aliases for ``symbols`` roll back to their previous version regardless of the check. Each rollback and its
    reason are recorded in ``alias_rollbacks``. Versions are not modified, and rerunning the check is a no-op.
    """
    registry = open_registry(spark, data_dir, output_dir)
    configs = read_input(spark, data_dir, "series_configs")
    rollback_plan = materialize(
        plan_rollbacks(configs, registry.refresh_aliases(), registry.runs(), symbols)
    )
    registry.roll_back(
        rollback_plan.where("action = 'rolled_back'").drop("action", "from_check")
    )
    return rollback_plan.drop("reason")


def release_and_serve_models(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Promote approved candidates, roll back unservable models, and serve requests using the stored aliases.

    Writes the registry, ``responses`` and ``rejected_requests``. A restart produces the same aliases and responses.
    """
    output_path = resolve_output_dir(spark, output_dir)
    promote_model_candidates(spark, data_dir, output_dir=output_path)
    rollback_model_aliases(spark, data_dir, output_dir=output_path)
    return answer_requests(
        spark, data_dir, read_serving_models(spark, data_dir, output_path), output_path
    )


JOBS = (promote_model_candidates, rollback_model_aliases, release_and_serve_models)
