"""Evaluate the agent against a golden dataset of questions and expected keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, transform

from tickloom.functions.jsontext import json_string, object_from_json
from tickloom.functions.tools import RETRIEVE_CONTEXT

_KEYWORD_OUTCOMES_SQL = """transform(expected_keywords, keyword -> CASE
    WHEN reject_reason IS NOT NULL THEN 'rejected'
    WHEN NOT contains(_lower.answer, lower(keyword)) THEN 'missed'
    WHEN contains(_lower.context, lower(keyword)) THEN 'context'
    WHEN contains(_lower.question, lower(keyword)) THEN 'question'
    ELSE 'other' END)"""


def parse_golden_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``valid`` and, for valid lines, ``question`` and ``expected_keywords``, without type coercion."""
    item = col("_item")
    is_valid_sql = "question IS NOT NULL AND forall(expected_keywords, keyword -> keyword IS NOT NULL) IS TRUE"
    parsed_columns = {
        "question": json_string(item["question"]),
        "expected_keywords": transform(item["expected_keywords"], json_string),
    }
    return (
        lines_df.withColumn(
            "_item",
            object_from_json(
                "line_text", "question: variant, expected_keywords: array<variant>"
            ),
        )
        .withColumns(parsed_columns)
        .withColumn("valid", expr(is_valid_sql))
        .selectExpr(
            *lines_df.columns,
            "valid",
            *(f"if(valid, {name}, NULL) AS {name}" for name in parsed_columns),
        )
    )


def classify_keyword_grounding(answers_df: DataFrame) -> DataFrame:
    """Add ``outcomes``: the source of each expected keyword in the answer, or the reason it is missing."""
    context_sql = (
        f"get(filter(steps, step -> step.tool = '{RETRIEVE_CONTEXT.name}'), 0).output"
    )
    lowercase_sql = f"struct(lower(answer) AS answer, lower({context_sql}) AS context, lower(question) AS question)"
    return (
        answers_df.withColumn("_lower", expr(lowercase_sql))
        .withColumn("outcomes", expr(_KEYWORD_OUTCOMES_SQL))
        .drop("_lower")
    )


def compute_keyword_hit_rates(answers_df: DataFrame, *keys: str) -> DataFrame:
    """Compute the fraction of each group's expected keywords found in their answers, ignoring case."""
    hits_sql = "array_size(filter(expected_keywords, keyword -> contains(lower(answer), lower(keyword))))"
    return (
        answers_df.groupBy(*keys)
        .agg(
            expr("count_if(valid) AS n_items"),
            expr("count_if(NOT valid) AS n_bad_lines"),
            expr("count_if(valid AND reject_reason IS NOT NULL) AS n_rejected"),
            expr("coalesce(sum(array_size(expected_keywords)), 0) AS n_keywords"),
            expr(f"coalesce(sum({hits_sql}), 0) AS n_hits"),
        )
        .withColumn(
            "keyword_hit_rate", expr("coalesce(try_divide(n_hits, n_keywords), 0D)")
        )
    )
