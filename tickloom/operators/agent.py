"""A rule-based agent that answers a DataFrame of questions without calling a language model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    expr,
    flatten,
    lit,
    struct,
    transform,
    when,
)

from tickloom.functions.guardrails import Guardrails
from tickloom.functions.tools import STANDARD_TOOLS, Tool
from tickloom.functions.wording import (
    ACTION,
    ANSWER,
    OBSERVATION,
    THOUGHT,
    model_description,
    render_template,
)
from tickloom.operators.joins import LookupTable
from tickloom.operators.search import Retriever

ANSWER_COLUMNS = ("reject_reason", "answer", "tools_used", "trace", "sources")


def _build_tool_step(tool: Tool, question: Column) -> Column:
    return struct(lit(tool.name).alias("tool"), tool.run(question).alias("output"))


def format_trace_lines(step: Column) -> dict[str, Column]:
    """Format the thought, action and observation trace lines for one step."""
    return {
        "thought": render_template(THOUGHT, tool=step["tool"]),
        "action": render_template(ACTION, tool=step["tool"]),
        "observation": render_template(OBSERVATION, output=step["output"]),
    }


class Agent:
    """Answers rows that have a ``symbol`` and a ``question``. An invalid question never fails the job."""

    def __init__(
        self,
        retriever: Retriever,
        configs: DataFrame,
        tools: Sequence[Tool] = STANDARD_TOOLS,
        guardrails: Guardrails = Guardrails(),
        template: str = ANSWER,
    ) -> None:
        self.retriever = retriever
        self.tools = tools
        self.guardrails = guardrails
        self.template = template
        self._descriptions = LookupTable(
            configs.select("symbol", model_description().alias("description")),
            ["symbol"],
        )

    def run_tools(self, questions: DataFrame) -> DataFrame:
        """Add ``reject_reason`` or, for accepted questions, ``steps`` (tool, output) and ``sources``."""
        no_config = expr("if(description IS NULL, 'no_config', NULL)")
        reason = coalesce(self.guardrails.reject_reason("question"), no_config)
        validated = self._descriptions.attach(questions, "left").withColumn(
            "reject_reason", reason
        )
        is_accepted = expr("reject_reason IS NULL")
        question = col("question")
        steps = [
            when(tool.is_called_by(question), _build_tool_step(tool, question))
            for tool in self.tools
        ]
        return self.retriever.with_context(
            validated, when(is_accepted, question)
        ).select(
            *questions.columns,
            "reject_reason",
            when(is_accepted, array_compact(array(*steps))).alias("steps"),
            "sources",
        )

    def answer(self, questions: DataFrame) -> DataFrame:
        """Add ``answer``, ``tools_used``, ``trace``, ``sources`` and ``steps``, or else a ``reject_reason``.

        Guardrails apply to the entire answer, so a blocked word in a quoted document also rejects it.
        """
        answer_text = render_template(
            self.template, outputs=array_join("steps.output", " ")
        )
        blocked_reason = when(self.guardrails.blocks("answer"), "blocked_answer")
        answered = (
            self.run_tools(questions)
            .withColumn("answer", answer_text)
            .withColumn("reject_reason", coalesce("reject_reason", blocked_reason))
        )
        output_cols = {
            "answer": col("answer"),
            "tools_used": col("steps.tool"),
            "trace": flatten(
                transform(
                    "steps", lambda step: array(*format_trace_lines(step).values())
                )
            ),
            "sources": col("sources"),
            "steps": col("steps"),
        }
        is_accepted = expr("reject_reason IS NULL")
        return answered.withColumns(
            {name: when(is_accepted, value) for name, value in output_cols.items()}
        )
