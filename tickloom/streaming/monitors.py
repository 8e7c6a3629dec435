"""Streaming aggregations that monitor forecast accuracy and question traffic.

Arbitrarily late rows must still be counted, so no watermark is set and state is never evicted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, trunc

from tickloom.functions.guardrails import Guardrails
from tickloom.functions.numeric import is_finite
from tickloom.functions.tools import DESCRIBE_MODEL, ESTIMATE_RISK, EXPLAIN_DRIFT
from tickloom.operators.metrics import regression_metrics
from tickloom.session import materialize, resolve_output_dir
from tickloom.sources.inputs import DataDir
from tickloom.sources.tables import PartitionedTable, upsert_by_key
from tickloom.streaming.runner import (
    RETAINED_VERSIONS,
    Pace,
    deduplicate_by_id,
    run_stream,
)

_COUNTED_TOOLS = {
    "n_model_tool": DESCRIBE_MODEL,
    "n_risk_tool": ESTIMATE_RISK,
    "n_drift_tool": EXPLAIN_DRIFT,
}


def _upsert_updates(
    aggregates: DataFrame, keys: list[str], output_dir: str, name: str, pace: Pace
) -> DataFrame:
    """Run a streaming aggregation and upsert each batch's updated groups, partitioned by the month of the last key."""
    table = PartitionedTable(
        aggregates.sparkSession, output_dir, name, "month_start", RETAINED_VERSIONS
    )

    def write_batch(updates: DataFrame, label: str) -> None:
        table.upsert(materialize(updates), upsert_by_key(*keys), label)

    with_month = aggregates.withColumn("month_start", trunc(keys[-1], "month"))
    return run_stream(with_month, write_batch, table, pace).drop("month_start")


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    pace: Pace = Pace(),
    output_dir: str | None = None,
) -> DataFrame:
    """Track each symbol's weekly forecast accuracy as forecasts and their outcomes arrive."""
    keys = ["symbol", "week_start"]
    outcomes = (
        pace.read(spark, data_dir, "forecast_log")
        .where(is_finite("predicted") & is_finite("actual"))
        .selectExpr(
            "forecast_id",
            "symbol",
            "trunc(due_date, 'week') AS week_start",
            "predicted",
            "actual",
        )
    )
    weekly_metrics = regression_metrics(
        deduplicate_by_id(outcomes, "forecast_id"), keys, "actual", "predicted"
    )
    return _upsert_updates(
        weekly_metrics,
        keys,
        resolve_output_dir(spark, output_dir),
        "weekly_forecast_errors",
        pace,
    )


def stream_guardrail_counts(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    pace: Pace = Pace(),
    output_dir: str | None = None,
) -> DataFrame:
    """Track daily counts of questions, guardrail rejections and tool calls for accepted questions."""
    is_accepted = expr("reason IS NULL")
    # Classify questions first so that only a few flags are shuffled, not the question text.
    classified_questions = pace.read(spark, data_dir, "agent_questions").select(
        "question_id",
        expr("date(asked_at) AS asked_date"),
        Guardrails().reject_reason("question").alias("reason"),
        *(
            tool.is_called_by("question").alias(name)
            for name, tool in _COUNTED_TOOLS.items()
        ),
    )
    daily_counts = (
        deduplicate_by_id(classified_questions, "question_id")
        .groupBy("asked_date")
        .agg(
            expr("count(1) AS n_questions"),
            *(
                expr(f"count_if(reason = '{reason}') AS n_{reason}")
                for reason in ("blank", "too_long", "blocked")
            ),
            count_if(is_accepted).alias("n_accepted"),
            *(count_if(is_accepted & col(name)).alias(name) for name in _COUNTED_TOOLS),
        )
    )
    return _upsert_updates(
        daily_counts,
        ["asked_date"],
        resolve_output_dir(spark, output_dir),
        "daily_guardrail_counts",
        pace,
    )


JOBS = (stream_forecast_errors, stream_guardrail_counts)
