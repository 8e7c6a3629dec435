"""Streaming jobs that score prediction requests and answer questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.agent import ANSWER_COLUMNS, Agent
from tickloom.operators.search import Retriever
from tickloom.operators.serving import (
    rejected_requests,
    score_requests,
    validate_requests,
)
from tickloom.plans.forecasts import read_serving_models
from tickloom.plans.search import article_index
from tickloom.session import materialize, resolve_output_dir
from tickloom.sources.index import load_index, save_index
from tickloom.sources.inputs import DataDir, read_input
from tickloom.sources.tables import AppendTable
from tickloom.streaming.runner import Pace, deduplicate_by_id, run_stream


def stream_predictions(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    pace: Pace = Pace(),
    output_dir: str | None = None,
) -> DataFrame:
    """Score requests as they arrive. Each micro-batch reloads the registry, so new models need no restart."""
    base_dir = resolve_output_dir(spark, output_dir)
    predictions = AppendTable(spark, base_dir, "streamed_predictions")
    quarantine = AppendTable(spark, base_dir, "streamed_rejected_requests")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        models = read_serving_models(spark, data_dir, base_dir)
        validated = materialize(validate_requests(batch_df, models))
        quarantine.append(rejected_requests(validated), label)
        predictions.append(score_requests(validated, models), label)

    requests = deduplicate_by_id(
        pace.read(spark, data_dir, "predict_requests"), "request_id"
    )
    return run_stream(requests, process_batch, predictions, pace)


def stream_answers(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    pace: Pace = Pace(),
    output_dir: str | None = None,
) -> DataFrame:
    """Answer questions as they arrive, using a knowledge base index saved at startup."""
    base_dir = resolve_output_dir(spark, output_dir)
    index = article_index(spark, data_dir)
    save_index(index, f"{base_dir}/article_index")
    saved_index = load_index(index.documents, f"{base_dir}/article_index")
    agent = Agent(Retriever(saved_index), read_input(spark, data_dir, "series_configs"))
    answers = AppendTable(spark, base_dir, "streamed_answers")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        answered = agent.answer(materialize(batch_df))
        answers.append(
            answered.select("question_id", "asked_at", *ANSWER_COLUMNS), label
        )

    questions = deduplicate_by_id(
        pace.read(spark, data_dir, "agent_questions"), "question_id"
    )
    return run_stream(questions, process_batch, answers, pace)


JOBS = (stream_predictions, stream_answers)
