"""DuckDB SQL equivalents of the forecast jobs that don't require model inference."""

from tickloom.plans.prices_sql import ERROR_METRICS
from tickloom.plans.registry_sql import LATEST_MODELS_CTES
from tickloom.plans.samples_sql import IS_FLOAT

REQUESTS_CTES = f"""
bodies AS (
    SELECT DISTINCT request_id, symbol, json_extract(if(json_valid(body), body, NULL), '$.sequences') AS member
    FROM predict_requests),
requests AS (
    SELECT request_id, symbol, CASE WHEN json_type(member) = 'ARRAY'
        AND len(list_filter(json_extract(member, '$[*]'), lambda x: json_type(x) IS DISTINCT FROM 'ARRAY')) = 0
        AND len(list_filter(json_extract(member, '$[*][*]'), lambda x: ({IS_FLOAT}) IS NOT TRUE)) = 0
        THEN member::DOUBLE[][] END AS sequences
    FROM bodies)"""

VALIDATE_PREDICTION_REQUESTS = f"""WITH {LATEST_MODELS_CTES}, {REQUESTS_CTES}
SELECT request_id,
    CASE WHEN sequences IS NULL THEN 'malformed'
        WHEN len(lengths) = 0 OR list_contains(lengths, 0) THEN 'empty'
        WHEN len(list_distinct(lengths)) > 1 THEN 'ragged'
        WHEN loadable IS NOT TRUE THEN 'no_model'
        WHEN lengths[1] != sequence_length THEN 'wrong_length' END AS reject_reason,
    len(sequences) AS n_sequences, len(flatten(sequences)) AS n_values
FROM (SELECT *, list_transform(sequences, lambda x: len(x)) AS lengths FROM requests)
LEFT JOIN latest USING (symbol)"""

FORECAST_ERROR_METRICS = f"""
SELECT symbol, run_id, horizon, count(y) AS n_scored, count(*) - count(y) AS n_unscored, {ERROR_METRICS}
FROM (
    SELECT *, CASE WHEN isfinite(actual) AND isfinite(predicted) THEN actual END AS y, y - predicted AS e
    FROM (SELECT DISTINCT * FROM forecast_log))
GROUP BY symbol, run_id, horizon"""
