"""Agent tool definitions and keyword-based routing."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, lit, lower, transform, when

from tickloom.functions.numeric import ColumnOrName
from tickloom.functions.risk import array_max_drawdown, array_volatility
from tickloom.functions.text import extract_numbers, null_to_empty
from tickloom.functions.wording import DRIFT_POLICY, risk_message


@dataclass(frozen=True)
class Tool:
    """A tool that the agent can invoke.

    The tool runs if the question contains one of its lowercase ``keywords``, or always if it has
    none. ``run`` maps the question to the output text. It may also read the ``context`` column
    (retrieved documents) and the ``description`` column (the symbol's configuration).
    """

    name: str
    description: str
    keywords: tuple[str, ...]
    run: Callable[[Column], Column]

    def is_called_by(self, question: ColumnOrName) -> Column:
        if not self.keywords:
            return lit(True)
        return lower(null_to_empty(question)).rlike(
            "|".join(map(re.escape, self.keywords))
        )


def _estimate_risk_from_question(question: Column) -> Column:
    def build_message(prices: Column) -> Column:
        return risk_message(
            prices, array_volatility(prices), array_max_drawdown(prices)
        )

    return transform(array(extract_numbers(question)), build_message)[0]


# Standard tools in execution order, each with its routing keywords.
RETRIEVE_CONTEXT = Tool(
    "retrieve_finance_context",
    "Quotes the articles closest to the question.",
    (),
    lambda _: col("context"),
)
DESCRIBE_MODEL = Tool(
    "describe_model_config",
    "States the settings of the symbol's model.",
    ("modelo", "lstm", "config", "ativo", "janela", "target"),
    lambda _: col("description"),
)
ESTIMATE_RISK = Tool(
    "estimate_market_risk",
    "Works out volatility and drawdown of the prices in the question.",
    ("risco", "volatil", "drawdown", "preço", "precos", "retorno"),
    _estimate_risk_from_question,
)
EXPLAIN_DRIFT = Tool(
    "explain_drift_policy",
    "States what each level of drift leads to.",
    ("drift", "psi", "monitoramento", "retrein"),
    lambda _: lit(DRIFT_POLICY),
)
STANDARD_TOOLS = (RETRIEVE_CONTEXT, DESCRIBE_MODEL, ESTIMATE_RISK, EXPLAIN_DRIFT)


def select_tools(
    question: ColumnOrName, tools: Sequence[Tool] = STANDARD_TOOLS
) -> Column:
    """Return the names of the tools that ``question`` is routed to, in execution order."""
    return array_compact(
        array(*(when(tool.is_called_by(question), tool.name) for tool in tools))
    )
