"""DuckDB SQL equivalents of the registry jobs."""

IS_LOADABLE = """coalesce(units > 0 AND sequence_length > 0 AND len(weights) = 12 * units::BIGINT * units + 13 * units + 1
    AND len(list_filter(weights, lambda w: isfinite(w))) = len(weights), false)"""

LATEST_MODELS_CTES = f"""
ready AS (
    SELECT *, row_number() OVER newest_first AS recency, lead(version) OVER newest_first AS previous_version,
        count(*) OVER (PARTITION BY symbol) AS n_ready, {IS_LOADABLE} AS loadable
    FROM model_runs WHERE status = 'READY' AND version IS NOT NULL
    WINDOW newest_first AS (PARTITION BY symbol ORDER BY version DESC, run_id DESC)),
latest AS (SELECT * FROM ready WHERE recency = 1)"""

LATEST_MODEL_VERSIONS = f"""WITH {LATEST_MODELS_CTES}
SELECT symbol, run_id, version, logged_at, data_version, previous_version, n_ready FROM latest"""

VALIDATE_DEPLOYED_MODELS = f"""WITH {LATEST_MODELS_CTES}
SELECT symbol, run_id, version,
    CASE WHEN run_id IS NULL THEN 'no_model' WHEN NOT loadable THEN 'unloadable'
        WHEN latest.sequence_length != series_configs.sequence_length THEN 'window_mismatch' ELSE 'ok' END AS outcome
FROM series_configs LEFT JOIN latest USING (symbol)"""

MODEL_LINEAGE = """
SELECT run_id, sample_id, symbol, version, data_version, bar_time, target,
    params['epochs'] AS epochs, params['batch_size'] AS batch_size,
    metrics['mae'] AS mae, metrics['rmse'] AS rmse, metrics['mape'] AS mape, metrics['r2'] AS r2
FROM model_runs JOIN stored_samples USING (symbol, data_version)
WHERE version IS NOT NULL AND dataset = 'train'"""

GOVERNANCE_TAG_AUDIT = """
SELECT *, len(missing_tags) = 0 AND n_train_rows > 0 AS compliant FROM (
    SELECT run_id, symbol, version,
        list_filter(['fairness_checked', 'git_sha', 'metrics', 'model_name', 'model_type', 'model_version', 'owner',
            'risk_level', 'training_data_version'], lambda name: coalesce(tags[name], '') = '') AS missing_tags,
        (SELECT count(*) FROM stored_samples AS s
            WHERE s.symbol = r.symbol AND s.data_version = r.data_version AND dataset = 'train') AS n_train_rows
    FROM model_runs AS r WHERE version IS NOT NULL)"""

MODEL_VERSION_AT_REQUEST = f"""WITH {LATEST_MODELS_CTES}
SELECT request_id, request.symbol, received_at, run_id, version, recency > 1 AS superseded
FROM predict_requests AS request LEFT JOIN ready ON ready.symbol = request.symbol AND logged_at <= received_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY recency) = 1"""
