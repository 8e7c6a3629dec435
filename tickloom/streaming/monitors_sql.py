"""DuckDB SQL for the expected final output of the monitoring streams."""

from tickloom.plans.prices_sql import ERROR_METRICS
from tickloom.plans.questions_sql import ROUTING_SQL
from tickloom.plans.search_sql import QUESTIONS_CTE, SCREENING_SQL

STREAM_FORECAST_ERRORS = f"""
SELECT symbol, date_trunc('week', due_date)::DATE AS week_start, count(*) AS n_scored, {ERROR_METRICS}
FROM (SELECT DISTINCT *, actual AS y, actual - predicted AS e FROM forecast_log)
WHERE isfinite(actual) AND isfinite(predicted)
GROUP BY symbol, week_start"""

STREAM_GUARDRAIL_COUNTS = f"""WITH {QUESTIONS_CTE}
SELECT asked_at::DATE AS asked_date, count(*) AS n_questions,
    count(*) FILTER (reason = 'blank') AS n_blank, count(*) FILTER (reason = 'too_long') AS n_too_long,
    count(*) FILTER (reason = 'blocked') AS n_blocked, count(*) FILTER (reason IS NULL) AS n_accepted,
    count(*) FILTER (reason IS NULL AND 'describe_model_config' IN tools) AS n_model_tool,
    count(*) FILTER (reason IS NULL AND 'estimate_market_risk' IN tools) AS n_risk_tool,
    count(*) FILTER (reason IS NULL AND 'explain_drift_policy' IN tools) AS n_drift_tool
FROM (SELECT *, {SCREENING_SQL} AS reason, {ROUTING_SQL} AS tools FROM questions)
GROUP BY asked_date"""
