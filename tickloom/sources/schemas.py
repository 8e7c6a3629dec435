"""Declared schemas of the input tables."""

INPUT_SCHEMAS = {
    "price_bars": """
        bar_id bigint, symbol string, bar_time timestamp_ntz, open_price double,
        high_price double, low_price double, close_price double, volume bigint,
        fetched_at timestamp_ntz""",
    "price_downloads": """
        download_id bigint, symbol string, fetched_at timestamp_ntz,
        headers array<array<string>>, cells array<array<string>>""",
    "series_configs": """
        symbol string, start_date date, end_date date, target string, sequence_length int,
        train_ratio double, epochs int, batch_size int""",
    "stored_samples": """
        sample_id bigint, symbol string, data_version bigint, dataset string,
        bar_time timestamp_ntz, sequence string, target double, target_unscaled double,
        update_timestamp_utc timestamp_ntz""",
    "model_runs": """
        run_id bigint, symbol string, version bigint, status string, logged_at timestamp_ntz,
        data_version bigint, sequence_length int, units int, weights array<float>,
        params map<string,string>, metrics map<string,double>, tags map<string,string>""",
    "model_approvals": """
        approval_id bigint, symbol string, run_id bigint, approved boolean, decided_at timestamp_ntz""",
    "predict_requests": """
        request_id bigint, symbol string, received_at timestamp_ntz, body string""",
    "forecast_log": """
        forecast_id bigint, symbol string, run_id bigint, logged_at timestamp_ntz, horizon int,
        due_date date, predicted double, actual double""",
    "drift_checks": """
        check_id bigint, requested_at timestamp_ntz, reference_values array<double>,
        current_values array<double>""",
    "kb_articles": """
        doc_no bigint, doc_id string, title string, content string, source string""",
    "market_notes": """
        doc_no bigint, doc_id string, title string, content string, source string,
        added_at timestamp_ntz""",
    "agent_questions": """
        question_id bigint, symbol string, asked_at timestamp_ntz, question string""",
    "golden_lines": """
        line_id bigint, symbol string, line_text string""",
}

PRICE_FIELDS = ("open_price", "high_price", "low_price", "close_price", "volume")
