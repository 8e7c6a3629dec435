"""Jobs that screen, route and answer questions, and evaluate the answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, when

from tickloom.functions.guardrails import Guardrails
from tickloom.functions.risk import array_max_drawdown, array_volatility
from tickloom.functions.text import extract_numbers
from tickloom.functions.tools import select_tools
from tickloom.functions.wording import (
    CONTEXT_ENTRY,
    model_description,
    render_template,
    risk_message,
)
from tickloom.operators.agent import ANSWER_COLUMNS, Agent, format_trace_lines
from tickloom.operators.golden import (
    classify_keyword_grounding,
    compute_keyword_hit_rates,
    parse_golden_lines,
)
from tickloom.operators.search import Retriever
from tickloom.plans.search import article_index, read_questions
from tickloom.session import materialize, resolve_output_dir
from tickloom.sizing import repartition_if_small
from tickloom.sources.inputs import DataDir, read_input, scan_golden_files
from tickloom.sources.tables import SnapshotTable


def _build_agent(
    spark: SparkSession, data_dir: DataDir, configs_path: str | None = None
) -> Agent:
    configs = read_input(spark, data_dir, "series_configs", configs_path)
    return Agent(Retriever(article_index(spark, data_dir)), configs)


def extract_question_numbers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Extract the numbers from each question in order, treating commas as decimal separators."""
    return read_questions(spark, data_dir).select(
        "question_id", extract_numbers("question").alias("numbers")
    )


def risk_from_text(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the volatility and maximum drawdown of the numbers in each question, with a summary message."""
    risk_metrics = {
        "volatility": array_volatility("numbers"),
        "max_drawdown": array_max_drawdown("numbers"),
    }
    return (
        extract_question_numbers(spark, data_dir)
        .withColumns(risk_metrics)
        .withColumn("message", risk_message("numbers", *risk_metrics))
        .selectExpr(
            "question_id",
            "bigint(size(numbers)) AS n_numbers",
            *risk_metrics,
            "message",
        )
    )


def screen_questions(
    spark: SparkSession, data_dir: DataDir, *, guardrails: Guardrails = Guardrails()
) -> DataFrame:
    """Screen every question for blank, oversized or malicious input."""
    first_match = get(guardrails.matches("question"), 0)
    return (
        read_questions(spark, data_dir)
        .withColumn("reject_reason", guardrails.reject_reason("question"))
        .withColumn("blocked_by", when(col("reject_reason") == "blocked", first_match))
        .selectExpr(
            "question_id",
            "coalesce(length(question), 0L) AS n_chars",
            "reject_reason",
            "blocked_by",
        )
    )


def screen_note_texts(
    spark: SparkSession, data_dir: DataDir, *, guardrails: Guardrails = Guardrails()
) -> DataFrame:
    """Flag notes that would cause the guardrails to reject any answer quoting them."""
    notes = repartition_if_small(read_input(spark, data_dir, "market_notes"), "doc_no")
    screened = notes.withColumn(
        "matched", guardrails.matches(render_template(CONTEXT_ENTRY))
    )
    return screened.selectExpr(
        "doc_no", "doc_id", "size(matched) > 0 AS blocked", "matched"
    )


def route_questions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Select the tools for each question by keyword, in call order."""
    return read_questions(spark, data_dir).select(
        "question_id", select_tools("question").alias("tools_used")
    )


def describe_model_configs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the agent's description of each symbol's model config."""
    return read_input(spark, data_dir, "series_configs").select(
        "symbol", model_description().alias("description")
    )


def agent_tool_traces(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run the tools on every accepted question and return an audit trail with one row per step."""
    steps = _build_agent(spark, data_dir).run_tools(read_questions(spark, data_dir))
    return (
        steps.selectExpr("question_id", "posexplode_outer(steps) AS (at, taken)")
        .where("at IS NOT NULL")
        .withColumns(format_trace_lines(col("taken")))
        .selectExpr(
            "question_id",
            "at + 1 AS step",
            "taken.tool AS tool",
            "thought",
            "action",
            "observation",
        )
    )


def answer_questions(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Screen and route each question, retrieve context, run the tools, then compose and screen the answer.

    Writes ``answers`` (including traces and sources) and ``rejected_questions``.
    """
    folder = resolve_output_dir(spark, output_dir)
    questions = read_questions(spark, data_dir)
    answers = SnapshotTable(spark, folder, "answers").replace(
        _build_agent(spark, data_dir).answer(questions).drop("steps")
    )
    rejected = answers.where("reject_reason IS NOT NULL").select(
        *questions.columns, "reject_reason"
    )
    SnapshotTable(spark, folder, "rejected_questions").replace(rejected)
    return answers.select("question_id", *ANSWER_COLUMNS)


def _read_golden_lines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return repartition_if_small(read_input(spark, data_dir, "golden_lines"), "line_id")


def read_golden_set(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the golden set, writing lines that fail schema validation to ``rejected_golden_lines``."""
    parsed_lines = materialize(parse_golden_lines(_read_golden_lines(spark, data_dir)))
    rejected = parsed_lines.where("NOT valid").select("line_id", "symbol", "line_text")
    SnapshotTable(
        spark, resolve_output_dir(spark, output_dir), "rejected_golden_lines"
    ).replace(rejected)
    return parsed_lines.drop("line_text")


def evaluate_golden_set(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    golden_files: str | None = None,
    configs_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the agent on each symbol's golden set and write the hit rate of expected keywords as JSON.

    ``golden_files`` is a ``<symbol>.jsonl`` file or a folder of them, and ``configs_path`` is the path
    to a config table. Both default to the tables in ``data_dir``.
    """
    lines = (
        scan_golden_files(spark, golden_files)
        if golden_files
        else _read_golden_lines(spark, data_dir)
    )
    hit_rates = compute_keyword_hit_rates(
        _build_agent(spark, data_dir, configs_path).answer(parse_golden_lines(lines)),
        "symbol",
    )
    folder = resolve_output_dir(spark, output_dir)
    return SnapshotTable(
        spark, folder, "keyword_hit_rates", file_format="json"
    ).replace(hit_rates)


def golden_keyword_grounding(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Classify each expected keyword by its source: the articles, the echoed question or other answer text."""
    answers = _build_agent(spark, data_dir).answer(
        parse_golden_lines(_read_golden_lines(spark, data_dir))
    )
    return (
        classify_keyword_grounding(answers)
        .selectExpr(
            "line_id",
            "posexplode(arrays_zip(expected_keywords, outcomes)) AS (at, pair)",
        )
        .selectExpr(
            "line_id",
            "at + 1 AS keyword_no",
            "pair.expected_keywords AS keyword",
            "pair.outcomes AS outcome",
        )
    )


JOBS = (
    extract_question_numbers,
    risk_from_text,
    screen_questions,
    screen_note_texts,
    route_questions,
    describe_model_configs,
    agent_tool_traces,
    answer_questions,
    read_golden_set,
    evaluate_golden_set,
    golden_keyword_grounding,
)
