"""DuckDB SQL equivalents of the exact drift jobs."""

from tickloom.plans.forecasts_sql import REQUESTS_CTES
from tickloom.plans.prices_sql import SERIES_CTE
from tickloom.plans.samples_sql import LOADED_SAMPLES_CTES


def format_four_decimals(value: str) -> str:
    """Return SQL that formats ``value`` as text, rounding to nine decimal places and then half-even to four."""
    billionths = f"round({value} * 1e9)::HUGEINT"
    rounded = f"(({billionths} + 49999 + ({billionths} // 100000) % 2) // 100000)"
    return f"coalesce(({rounded} // 10000) || '.' || lpad(({rounded} % 10000)::VARCHAR, 4, '0'), 'nan')"


def build_psi_ctes(group: str, period: str = "") -> str:
    """Build the CTEs that compute PSI from the ``value`` columns of ``before`` and ``now``, ending in ``verdicts``."""
    keys = f"{group}, {period}" if period else group
    return f"""
    sorted AS (SELECT {group}, list(value ORDER BY value) AS xs, count(*) AS n_baseline FROM before GROUP BY ALL),
    profile AS (
        SELECT {group}, n_baseline, list_sort(list_distinct(list_transform(
            list_transform(list_transform(range(11), lambda i: (n_baseline - 1) * (i * 0.1::DOUBLE)), lambda h: {{
                't': h - floor(h), 'a': xs[floor(h)::BIGINT + 1], 'b': xs[least(floor(h)::BIGINT + 2, n_baseline)]}}),
            lambda p: if(p.t < 0.5, p.a + (p.b - p.a) * p.t, p.b - (p.b - p.a) * (1 - p.t))))) AS edges
        FROM sorted),
    buckets AS (
        SELECT {group}, bucket_no::INT AS bucket_no, edges[bucket_no] AS lower_edge, edges[bucket_no + 1] AS upper_edge,
            bucket_no = len(edges) - 1 AS is_last
        FROM (SELECT *, unnest(range(1, len(edges))) AS bucket_no FROM profile)),
    expected AS (
        SELECT {group}, bucket_no, lower_edge, upper_edge,
            count(*) FILTER (value >= lower_edge AND (value < upper_edge OR is_last AND value = upper_edge)) AS n_before
        FROM buckets JOIN before USING ({group}) GROUP BY ALL),
    observed AS (
        SELECT {keys}, bucket_no,
            count(*) FILTER (value >= lower_edge AND (value < upper_edge OR is_last AND value = upper_edge)) AS n_now
        FROM buckets JOIN now USING ({group}) GROUP BY ALL),
    indices AS (
        SELECT {keys}, sum((c - b) * ln(c / b)) AS total FROM (
            SELECT *, greatest(n_before / sum(n_before) OVER side, 1e-6) AS b,
                greatest(n_now / greatest(sum(n_now) OVER side, 1), 1e-6) AS c
            FROM expected JOIN observed USING ({group}, bucket_no) WINDOW side AS (PARTITION BY {keys}))
        GROUP BY ALL),
    verdicts AS (
        SELECT * EXCLUDE (total), coalesce(total, 0) AS psi,
            CASE WHEN psi >= 0.2 THEN 'critical' WHEN psi >= 0.1 THEN 'warning' ELSE 'ok' END AS status
        FROM (
            SELECT {keys}, count(*) AS n_current,
                count(*) FILTER (value < edges[1] OR value > edges[-1]) AS n_out_of_range
            FROM now JOIN profile USING ({group}) GROUP BY ALL)
        LEFT JOIN indices USING ({keys}))"""


CELLS_CTE = """
cells AS (
    SELECT symbol, bar_time, date_trunc('month', bar_time)::DATE AS month_start,
        unnest(['open_price', 'high_price', 'low_price', 'close_price', 'volume']) AS feature,
        unnest([open_price, high_price, low_price, close_price, volume::DOUBLE]) AS value
    FROM price_bars)"""

FEATURES_CTES = f"""{CELLS_CTE},
before AS (SELECT symbol, feature, value FROM cells WHERE isfinite(value) AND bar_time < '2024-01-01'),
now AS (SELECT * FROM cells WHERE isfinite(value) AND bar_time >= '2024-01-01')"""

_VALUE_COUNTS_SQL = """count(*) FILTER (isfinite(value) AND bar_time < '2024-01-01') AS n_baseline,
    count(*) FILTER (isfinite(value) AND bar_time >= '2024-01-01') AS n_current"""
_DRIFT_RESULT_SQL = "n_out_of_range, psi, coalesce(status, 'no_data') AS status"

PRICE_DRIFT_REPORT = f"""WITH {FEATURES_CTES}, {build_psi_ctes("symbol, feature")}
SELECT sizes.*, {_DRIFT_RESULT_SQL}
FROM (SELECT symbol, feature, {_VALUE_COUNTS_SQL} FROM cells GROUP BY ALL) AS sizes
LEFT JOIN verdicts USING (symbol, feature)"""

MARKET_WIDE_DRIFT = f"""WITH {FEATURES_CTES}, {build_psi_ctes("feature")}
SELECT sizes.*, coalesce(edges, []) AS edges, {_DRIFT_RESULT_SQL}
FROM (SELECT feature, {_VALUE_COUNTS_SQL} FROM cells GROUP BY ALL) AS sizes
LEFT JOIN profile USING (feature) LEFT JOIN verdicts USING (feature)"""

BASELINE_QUANTILE_EDGES = f"""WITH {FEATURES_CTES}, {build_psi_ctes("symbol, feature")}
SELECT symbol, feature, generate_subscripts(edges, 1)::INT AS edge_no, unnest(edges) AS edge, n_baseline FROM profile"""

DRIFT_BUCKET_HISTOGRAM = f"""WITH {FEATURES_CTES}, {build_psi_ctes("symbol, feature")}
SELECT symbol, feature, bucket_no, lower_edge, upper_edge, n_before AS n_baseline, coalesce(n_now, 0) AS n_current
FROM expected LEFT JOIN observed USING (symbol, feature, bucket_no)"""

MONTHLY_RETURN_DRIFT = f"""WITH {SERIES_CTE},
changes AS (
    SELECT symbol, bar_time, date_trunc('month', bar_time)::DATE AS month_start,
        (close_price - previous_close) / nullif(previous_close, 0) AS value
    FROM series),
before AS (SELECT symbol, value FROM changes WHERE isfinite(value) AND bar_time < '2024-01-01'),
now AS (SELECT * FROM changes WHERE isfinite(value) AND bar_time >= '2024-01-01'),
{build_psi_ctes("symbol", "month_start")}
SELECT * FROM verdicts"""

DRIFT_CHECK_SUMMARIES = f"""WITH
before AS (SELECT * FROM (SELECT check_id, unnest(reference_values) AS value FROM drift_checks) WHERE isfinite(value)),
now AS (SELECT * FROM (SELECT check_id, unnest(current_values) AS value FROM drift_checks) WHERE isfinite(value)),
{build_psi_ctes("check_id")}
SELECT check_id, psi, coalesce(verdicts.status, 'no_data') AS status,
    'Feature=Close; PSI=' || {format_four_decimals("psi")} || '; status=' || verdicts.status || '.' AS summary
FROM drift_checks LEFT JOIN verdicts USING (check_id)"""

SAMPLE_DRIFT_REPORT = f"""WITH {LOADED_SAMPLES_CTES},
before AS (SELECT symbol, target AS value FROM loaded WHERE dataset = 'train'),
now AS (SELECT symbol, target AS value FROM loaded WHERE dataset = 'test'),
{build_psi_ctes("symbol")}
SELECT sizes.*, {_DRIFT_RESULT_SQL} FROM (
    SELECT symbol, data_version,
        count(*) FILTER (dataset = 'train') AS n_baseline, count(*) FILTER (dataset = 'test') AS n_current
    FROM loaded GROUP BY ALL) AS sizes
LEFT JOIN verdicts USING (symbol)"""

REQUEST_INPUT_DRIFT = f"""WITH {LOADED_SAMPLES_CTES}, {REQUESTS_CTES},
before AS (SELECT symbol, target AS value FROM loaded WHERE dataset = 'train'),
now AS (SELECT symbol, unnest(flatten(sequences)) AS value FROM requests),
{build_psi_ctes("symbol")}
SELECT symbol, n_baseline, n_current, n_out_of_range, psi, status FROM verdicts JOIN profile USING (symbol)"""
