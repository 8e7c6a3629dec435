"""User-facing message templates and rendering helpers."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    lit,
    size,
    when,
)

from tickloom.functions.numeric import ColumnOrName, finite_or_null, four_decimals

# Templates for retrieved context, tool outputs, traces, answers and drift summaries.
CONTEXT_ENTRY = "[{doc_id}] {title}: {content} Fonte: {source}"
NO_CONTEXT = "Nenhum contexto financeiro relevante encontrado."
MODEL_DESCRIPTION = (
    "Modelo: LSTM de regressão para {symbol}. Janela={sequence_length}, treino={percent}%, "
    "período={start_date} até {end_date}, target={target}."
)
RISK = "Volatilidade aproximada={volatility}; max drawdown aproximado={max_drawdown}."
NO_RISK = "Risco não calculado: informe ao menos dois preços ou retornos numéricos."
DRIFT_POLICY = (
    "Política de drift: PSI >= 0.1 gera warning; PSI >= 0.2 é crítico e deve disparar análise de dados, "
    "retreinamento candidato e aprovação antes de promover nova versão."
)
THOUGHT = "Thought: preciso usar {tool} para responder no contexto financeiro."
ACTION = "Action: {tool}"
OBSERVATION = "Observation: {output}"
ANSWER = (
    "Pergunta: {question}\n"
    "Resposta fundamentada no contexto do projeto: {outputs}\n"
    "Limite: esta resposta não é recomendação de investimento."
)
DRIFT_SUMMARY = "Feature={feature}; PSI={psi}; status={status}."


def render_template(template: str, **fields: ColumnOrName) -> Column:
    """Substitute each ``{name}`` placeholder from ``fields``, falling back to the column of that name.

    Null values render as empty strings.
    """
    parts: list[ColumnOrName] = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(fields.get(name, name))
    return concat_ws("", *parts)


def model_description() -> Column:
    """Render the model description for a ``series_configs`` row."""
    percent = call_function(
        "format_number", finite_or_null(col("train_ratio") * 100), lit("0")
    )
    return render_template(MODEL_DESCRIPTION, percent=coalesce(percent, lit("nan")))


def risk_message(
    prices: ColumnOrName, volatility: ColumnOrName, max_drawdown: ColumnOrName
) -> Column:
    """Render volatility and maximum drawdown as a message, or return ``NO_RISK`` for fewer than two prices."""
    message = render_template(
        RISK,
        volatility=four_decimals(volatility),
        max_drawdown=four_decimals(max_drawdown),
    )
    return when(size(prices) < 2, NO_RISK).otherwise(message)
