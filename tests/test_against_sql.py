"""Check every job that can be expressed in SQL against its reference query."""

from tests.support import (
    JOIN_SEARCH_CONF,
    LOW_LIMITS_CONF,
    Inputs,
    assert_same_rows,
    run_sql,
    runs,
)
from tickloom.plans import (
    drift,
    drift_sql,
    forecasts,
    forecasts_sql,
    monitoring,
    monitoring_sql,
    prices,
    prices_sql,
    questions,
    questions_sql,
    registry,
    registry_sql,
    release,
    release_sql,
    risk,
    risk_sql,
    samples,
    samples_sql,
    search,
    search_sql,
)
from tickloom.streaming import (
    endpoints,
    endpoints_sql,
    market,
    market_sql,
    monitors,
    monitors_sql,
)

JOB_SQL = {
    drift.price_drift_report: drift_sql.PRICE_DRIFT_REPORT,
    drift.market_wide_drift: drift_sql.MARKET_WIDE_DRIFT,
    drift.baseline_quantile_edges: drift_sql.BASELINE_QUANTILE_EDGES,
    drift.drift_bucket_histogram: drift_sql.DRIFT_BUCKET_HISTOGRAM,
    drift.monthly_return_drift: drift_sql.MONTHLY_RETURN_DRIFT,
    drift.drift_check_summaries: drift_sql.DRIFT_CHECK_SUMMARIES,
    drift.sample_drift_report: drift_sql.SAMPLE_DRIFT_REPORT,
    drift.request_input_drift: drift_sql.REQUEST_INPUT_DRIFT,
    forecasts.validate_prediction_requests: forecasts_sql.VALIDATE_PREDICTION_REQUESTS,
    forecasts.forecast_error_metrics: forecasts_sql.FORECAST_ERROR_METRICS,
    prices.scan_configured_prices: prices_sql.SCAN_CONFIGURED_PRICES,
    prices.preprocess_price_series: prices_sql.PREPROCESS_PRICE_SERIES,
    prices.fit_minmax_scalers: prices_sql.FIT_MINMAX_SCALERS,
    prices.scale_with_train_range: prices_sql.SCALE_WITH_TRAIN_RANGE,
    prices.sliding_price_windows: prices_sql.SLIDING_PRICE_WINDOWS,
    prices.scaler_mismatch_audit: prices_sql.SCALER_MISMATCH_AUDIT,
    prices.last_value_baseline_metrics: prices_sql.LAST_VALUE_BASELINE_METRICS,
    prices.series_readiness_report: prices_sql.SERIES_READINESS_REPORT,
    prices.prepare_sample_tables: prices_sql.PREPARE_SAMPLE_TABLES,
    questions.describe_model_configs: questions_sql.DESCRIBE_MODEL_CONFIGS,
    questions.extract_question_numbers: questions_sql.EXTRACT_QUESTION_NUMBERS,
    questions.risk_from_text: questions_sql.RISK_FROM_TEXT,
    questions.screen_questions: questions_sql.SCREEN_QUESTIONS,
    questions.screen_note_texts: questions_sql.SCREEN_NOTE_TEXTS,
    questions.route_questions: questions_sql.ROUTE_QUESTIONS,
    questions.agent_tool_traces: questions_sql.AGENT_TOOL_TRACES,
    questions.answer_questions: questions_sql.ANSWER_QUESTIONS,
    questions.read_golden_set: questions_sql.READ_GOLDEN_SET,
    questions.golden_keyword_grounding: questions_sql.GOLDEN_KEYWORD_GROUNDING,
    questions.evaluate_golden_set: questions_sql.EVALUATE_GOLDEN_SET,
    registry.latest_model_versions: registry_sql.LATEST_MODEL_VERSIONS,
    registry.validate_deployed_models: registry_sql.VALIDATE_DEPLOYED_MODELS,
    registry.governance_tag_audit: registry_sql.GOVERNANCE_TAG_AUDIT,
    registry.model_version_at_request: registry_sql.MODEL_VERSION_AT_REQUEST,
    release.promote_model_candidates: release_sql.PROMOTE_MODEL_CANDIDATES,
    release.rollback_model_aliases: release_sql.ROLLBACK_MODEL_ALIASES,
    monitoring.monitor_deployed_models: monitoring_sql.MONITOR_DEPLOYED_MODELS,
    monitoring.settle_forecast_outcomes: monitoring_sql.SETTLE_FORECAST_OUTCOMES,
    risk.simple_returns: risk_sql.SIMPLE_RETURNS,
    risk.running_drawdown: risk_sql.RUNNING_DRAWDOWN,
    risk.series_risk_summary: risk_sql.SERIES_RISK_SUMMARY,
    risk.rolling_window_risk: risk_sql.ROLLING_WINDOW_RISK,
    risk.yearly_riskiest_symbols: risk_sql.YEARLY_RISKIEST_SYMBOLS,
    risk.drawdown_episodes: risk_sql.DRAWDOWN_EPISODES,
    samples.load_sample_tables: samples_sql.LOAD_SAMPLE_TABLES,
    samples.validation_tail_split: samples_sql.VALIDATION_TAIL_SPLIT,
    samples.fit_label_scalers: samples_sql.FIT_LABEL_SCALERS,
    samples.sample_change_feed: samples_sql.SAMPLE_CHANGE_FEED,
    samples.merge_sample_changes: samples_sql.MERGE_SAMPLE_CHANGES,
    search.note_term_counts: search_sql.NOTE_TERM_COUNTS,
    search.build_tfidf_index: search_sql.BUILD_TFIDF_INDEX,
    search.upsert_tfidf_vocabulary: search_sql.UPSERT_TFIDF_VOCABULARY,
    search.question_term_vectors: search_sql.QUESTION_TERM_VECTORS,
    search.score_notes_for_query: search_sql.SCORE_NOTES_FOR_QUERY,
    search.retrieve_top_articles: search_sql.RETRIEVE_TOP_ARTICLES,
    search.retrieve_top_notes: search_sql.RETRIEVE_TOP_NOTES,
    search.format_retrieval_context: search_sql.FORMAT_RETRIEVAL_CONTEXT,
    search.article_citation_report: search_sql.ARTICLE_CITATION_REPORT,
    search.knowledge_base_gaps: search_sql.KNOWLEDGE_BASE_GAPS,
    endpoints.stream_answers: endpoints_sql.STREAM_ANSWERS,
    market.stream_price_drift: market_sql.STREAM_PRICE_DRIFT,
    market.stream_series_risk: market_sql.STREAM_SERIES_RISK,
    monitors.stream_forecast_errors: monitors_sql.STREAM_FORECAST_ERRORS,
    monitors.stream_guardrail_counts: monitors_sql.STREAM_GUARDRAIL_COUNTS,
}


def assert_matches_sql(run):
    expected = run_sql(JOB_SQL[run.job], run.data_dir)
    assert run.rows.column_names == expected.column_names
    assert len(expected) > 0
    assert_same_rows(run.rows, expected)


@runs(*JOB_SQL)
def test_job_matches_reference_sql(run):
    assert_matches_sql(run)


@runs(
    search.retrieve_top_notes,
    questions.answer_questions,
    on=[Inputs("odd", True, LOW_LIMITS_CONF | JOIN_SEARCH_CONF)],
)
def test_job_matches_reference_sql_without_index_broadcast(run):
    assert_matches_sql(run)
