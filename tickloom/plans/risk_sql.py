"""DuckDB SQL equivalents of the risk jobs."""

from tickloom.plans.prices_sql import SERIES_CTE

# Volatility and maximum drawdown aggregates. Requires close_price, previous_close and peak columns.
RISK_METRICS = """
    stddev_pop((close_price - previous_close) / nullif(previous_close, 0)) AS volatility,
    abs(min((close_price - peak) / nullif(peak, 0))) AS max_drawdown"""


def build_period_risk_sql(period_expr: str, period_alias: str) -> str:
    """Build a query that computes risk metrics per symbol and calendar period."""
    return f"""
    SELECT symbol, {period_alias}, count(*) AS n_prices, {RISK_METRICS} FROM (
        SELECT symbol, {period_expr} AS {period_alias}, close_price,
            lag(close_price) OVER so_far AS previous_close, max(close_price) OVER so_far AS peak
        FROM price_bars WHERE isfinite(close_price) AND bar_time IS NOT NULL
        WINDOW so_far AS (PARTITION BY symbol, {period_expr} ORDER BY bar_time, bar_id))
    GROUP BY symbol, {period_alias} HAVING count(*) >= 2"""


SIMPLE_RETURNS = f"""WITH {SERIES_CTE}
SELECT symbol, seq_no, bar_time, close_price, previous_close,
    (close_price - previous_close) / nullif(previous_close, 0) AS simple_return
FROM series WHERE seq_no > 1"""

RUNNING_DRAWDOWN = f"""WITH {SERIES_CTE}
SELECT symbol, seq_no, bar_time, close_price, peak, (close_price - peak) / nullif(peak, 0) AS drawdown FROM series"""

SERIES_RISK_SUMMARY = f"""WITH {SERIES_CTE}
SELECT symbol, count(*) AS n_prices, count(*) FILTER (previous_close = 0) AS n_undefined_returns, {RISK_METRICS}
FROM series WHERE n >= 2 GROUP BY symbol"""

ROLLING_WINDOW_RISK = f"""WITH {SERIES_CTE},
members AS (SELECT symbol, seq_no AS member_no, unnest(range(seq_no, seq_no + 60)) AS seq_no, close_price FROM series),
figures AS (
    SELECT symbol, seq_no, {RISK_METRICS} FROM (
        SELECT *, lag(close_price) OVER so_far AS previous_close, max(close_price) OVER so_far AS peak
        FROM members WINDOW so_far AS (PARTITION BY symbol, seq_no ORDER BY member_no))
    GROUP BY symbol, seq_no HAVING count(*) = 60)
SELECT symbol, seq_no, bar_time, volatility, max_drawdown FROM figures JOIN series USING (symbol, seq_no)"""

YEARLY_RISKIEST_SYMBOLS = f"""
SELECT bar_year, row_number() OVER (PARTITION BY bar_year ORDER BY round(volatility, 9) DESC, symbol)::INT AS risk_rank,
    symbol, n_prices, volatility, max_drawdown
FROM ({build_period_risk_sql("year(bar_time)::INT", "bar_year")})
WHERE volatility IS NOT NULL QUALIFY risk_rank <= 10"""

DRAWDOWN_EPISODES = f"""WITH {SERIES_CTE},
under_water AS (
    SELECT *, seq_no - row_number() OVER (PARTITION BY symbol ORDER BY seq_no) AS stretch
    FROM series WHERE close_price < peak)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY stretch) AS episode_no,
    min(seq_no) AS start_no, first(seq_no ORDER BY close_price, seq_no) AS trough_no, max(seq_no) AS end_no,
    peak, min(close_price) AS trough, abs((trough - peak) / nullif(peak, 0)) AS depth, end_no < n AS recovered
FROM under_water GROUP BY symbol, stretch, peak, n"""
