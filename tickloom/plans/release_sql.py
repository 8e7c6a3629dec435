"""DuckDB SQL equivalents of the model promotion and rollback jobs."""

from tickloom.plans.registry_sql import LATEST_MODELS_CTES, IS_LOADABLE

PROMOTE_MODEL_CANDIDATES = f"""WITH {LATEST_MODELS_CTES},
decisions AS (
    SELECT * FROM model_approvals WHERE approved IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, symbol ORDER BY decided_at DESC, approval_id DESC) = 1),
judged AS (
    SELECT run_id, symbol, approval_id, decided_at,
        CASE WHEN approved IS NULL THEN 'pending' WHEN NOT approved THEN 'rejected'
            WHEN NOT {IS_LOADABLE} THEN 'unloadable' ELSE 'promoted' END AS outcome
    FROM model_runs LEFT JOIN decisions USING (run_id, symbol) WHERE version IS NULL),
numbered AS (
    SELECT judged.*, CASE WHEN outcome = 'promoted'
        THEN highest + row_number() OVER (PARTITION BY symbol, outcome ORDER BY decided_at, run_id) END AS version
    FROM judged JOIN (SELECT symbol, coalesce(max(version), 0) AS highest FROM model_runs GROUP BY ALL) USING (symbol))
SELECT numbered.*, latest.version AS alias_before,
    coalesce(max(numbered.version) OVER (PARTITION BY symbol), latest.version) AS alias_after
FROM numbered LEFT JOIN latest USING (symbol)"""

ROLLBACK_MODEL_ALIASES = f"""WITH {LATEST_MODELS_CTES},
checked AS (
    SELECT symbol, run_id, version, recency, CASE WHEN NOT loadable THEN 'unloadable'
        WHEN ready.sequence_length != series_configs.sequence_length THEN 'window_mismatch' ELSE 'ok' END AS outcome
    FROM ready LEFT JOIN series_configs USING (symbol)),
sound AS (SELECT * FROM checked WHERE outcome = 'ok' QUALIFY recency = min(recency) OVER (PARTITION BY symbol))
SELECT symbol, checked.run_id AS from_run_id, checked.version AS from_version, checked.outcome AS from_check,
    CASE WHEN sound.recency = 1 THEN 'kept' WHEN sound.recency > 1 THEN 'rolled_back' ELSE 'no_fallback' END AS action,
    coalesce(sound.run_id, checked.run_id) AS to_run_id, coalesce(sound.version, checked.version) AS to_version
FROM checked LEFT JOIN sound USING (symbol) WHERE checked.recency = 1"""
