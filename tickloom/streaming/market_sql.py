"""DuckDB SQL for the expected final output of the drift and risk streams."""

from tickloom.plans.drift_sql import FEATURES_CTES, build_psi_ctes
from tickloom.plans.risk_sql import build_period_risk_sql

STREAM_PRICE_DRIFT = f"""WITH {FEATURES_CTES}, {build_psi_ctes("symbol, feature", "month_start")}
SELECT * FROM verdicts WHERE feature IN ('close_price', 'volume')"""

STREAM_SERIES_RISK = build_period_risk_sql(
    "date_trunc('month', bar_time)::DATE", "month_start"
)
