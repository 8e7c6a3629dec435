"""DuckDB SQL equivalents of the monitoring jobs."""

from tickloom.plans.downloads_sql import UPSERT_PRICE_HISTORY
from tickloom.plans.drift_sql import CELLS_CTE, build_psi_ctes
from tickloom.plans.forecasts_sql import FORECAST_ERROR_METRICS
from tickloom.plans.prices_sql import SERIES_READINESS_REPORT
from tickloom.plans.registry_sql import LATEST_MODELS_CTES

MONITOR_DEPLOYED_MODELS = f"""WITH {LATEST_MODELS_CTES}, {CELLS_CTE},
targets AS (
    SELECT * FROM cells JOIN series_configs USING (symbol) JOIN ({SERIES_READINESS_REPORT}) USING (symbol)
    WHERE feature = target_column AND isfinite(value)),
before AS (SELECT symbol, value FROM targets WHERE bar_time >= start_date AND bar_time < end_date),
now AS (SELECT symbol, value FROM targets WHERE bar_time >= end_date),
{build_psi_ctes("symbol")},
ranges AS (SELECT symbol, min(value) AS data_min, max(value) AS data_max, count(*) AS n FROM before GROUP BY symbol),
live AS (SELECT * FROM ({FORECAST_ERROR_METRICS}) WHERE horizon = 1)
SELECT symbol, run_id, version, target, start_date, end_date, data_min, data_max, coalesce(n, 0) AS n_baseline,
    (SELECT count(*) FROM now WHERE now.symbol = latest.symbol) AS n_current,
    n_out_of_range, psi, coalesce(verdicts.status, 'no_data') AS drift_status,
    if(isfinite(metrics['rmse']), metrics['rmse'], NULL) AS logged_rmse,
    coalesce(n_scored, 0) AS n_scored, rmse AS live_rmse
FROM series_configs JOIN latest USING (symbol) LEFT JOIN ranges USING (symbol) LEFT JOIN verdicts USING (symbol)
LEFT JOIN live USING (symbol, run_id)"""

SETTLE_FORECAST_OUTCOMES = f"""WITH day_closes AS (
    SELECT symbol, bar_time::DATE AS due_date, arg_max(close_price, bar_time) AS history_close
    FROM ({UPSERT_PRICE_HISTORY}) GROUP BY ALL)
SELECT forecast_id, symbol, run_id, horizon, due_date, predicted,
    if(isfinite(logged.actual), logged.actual, history_close) AS actual, history_close,
    CASE WHEN isfinite(logged.actual) THEN 'kept' WHEN history_close IS NOT NULL THEN 'filled' ELSE 'open' END AS status
FROM (SELECT DISTINCT * FROM forecast_log) AS logged LEFT JOIN day_closes USING (symbol, due_date)"""
