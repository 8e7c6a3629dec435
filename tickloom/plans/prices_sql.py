"""DuckDB SQL equivalents of the price jobs."""

SERIES_CTE = """
series AS (
    SELECT symbol, bar_id, bar_time, close_price, seq_no,
        count(*) OVER whole AS n,
        lag(close_price) OVER (whole ORDER BY seq_no) AS previous_close,
        max(close_price) OVER (whole ORDER BY seq_no) AS peak,
        (close_price - min(close_price) OVER whole)
            / coalesce(nullif(max(close_price) OVER whole - min(close_price) OVER whole, 0), 1) AS scaled
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_time NULLS LAST, bar_id) AS seq_no
        FROM price_bars WHERE isfinite(close_price))
    WINDOW whole AS (PARTITION BY symbol))"""

# MAE, RMSE, MAPE and R-squared over rows with an actual value y and an error e.
ERROR_METRICS = """
    avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, 100 * avg(abs(e / nullif(y, 0))) AS mape,
    CASE WHEN min(y) = max(y) THEN 0 ELSE 1 - sum(e * e) / (count(y) * var_pop(y)) END AS r2"""

_READINESS_CTES = """
resolved AS (
    SELECT *, coalesce(
        (SELECT name FROM fields WHERE name = target),
        (SELECT min(name) FROM fields WHERE starts_with(name, lower(target) || '_') HAVING count(*) = 1)
    ) AS target_column
    FROM series_configs),
chosen AS (
    SELECT * FROM (
        SELECT symbol, bar_time, bar_id,
            CASE target_column WHEN 'open_price' THEN open_price WHEN 'high_price' THEN high_price
                WHEN 'low_price' THEN low_price WHEN 'close_price' THEN close_price
                WHEN 'volume' THEN volume::DOUBLE END AS value
        FROM price_bars JOIN resolved USING (symbol)
        WHERE bar_time >= start_date AND bar_time < end_date)
    WHERE isfinite(value)),
sized AS (
    SELECT *, (SELECT count(*) FROM chosen WHERE chosen.symbol = resolved.symbol) AS n_values FROM resolved),
assessed AS (
    SELECT *, n_values - sequence_length AS n, floor(n * train_ratio) AS k,
        CASE WHEN target_column IS NULL THEN 'no_target'
            WHEN sequence_length < 1 OR epochs < 1 OR batch_size < 1 OR NOT isfinite(train_ratio) THEN 'bad_config'
            WHEN n < 1 THEN 'too_short' WHEN k < 1 OR k >= n THEN 'empty_split' ELSE 'ready' END AS status
    FROM sized)"""

_FIELDS_CTE = "fields(name) AS (VALUES ('open_price'), ('high_price'), ('low_price'), ('close_price'), ('volume'))"

SCAN_CONFIGURED_PRICES = """
SELECT bar_id, symbol, bar_time, open_price, high_price, low_price, close_price, volume
FROM price_bars JOIN series_configs USING (symbol)
WHERE bar_time >= start_date AND bar_time < end_date"""

PREPROCESS_PRICE_SERIES = f"""WITH {SERIES_CTE}
SELECT symbol, seq_no, bar_id, bar_time, close_price, scaled AS scaled_target FROM series"""

FIT_MINMAX_SCALERS = """
SELECT symbol, count(x) AS n_values, count(*) - count(x) AS n_missing, min(x) AS data_min, max(x) AS data_max,
    CASE WHEN min(x) = max(x) THEN 1 ELSE max(x) - min(x) END AS data_range
FROM (SELECT symbol, CASE WHEN isfinite(close_price) THEN close_price END AS x FROM price_bars)
GROUP BY symbol"""

SCALE_WITH_TRAIN_RANGE = f"""WITH {SERIES_CTE},
split AS (SELECT *, seq_no <= 60 + floor((n - 60) * 0.8::DOUBLE) AS is_train FROM series WHERE n >= 62),
ranges AS (SELECT symbol, min(close_price) AS low, max(close_price) AS high FROM split WHERE is_train GROUP BY symbol)
SELECT symbol, seq_no, if(is_train, 'train', 'test') AS dataset, close_price,
    (close_price - low) / coalesce(nullif(high - low, 0), 1) AS scaled_target,
    close_price < low OR close_price > high AS out_of_range
FROM split JOIN ranges USING (symbol)"""

SLIDING_PRICE_WINDOWS = f"""WITH {SERIES_CTE}
SELECT symbol, seq_no - 60 AS sample_no, bar_time,
    list(scaled) OVER (PARTITION BY symbol ORDER BY seq_no ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS sequence,
    scaled AS target
FROM series QUALIFY seq_no > 60"""

SCALER_MISMATCH_AUDIT = f"""WITH {SERIES_CTE},
ranges AS (
    SELECT symbol, min(close_price) AS series_min, max(close_price) AS series_max,
        min(close_price) FILTER (seq_no > 60) AS label_min, max(close_price) FILTER (seq_no > 60) AS label_max
    FROM series WHERE n > 60 GROUP BY symbol)
SELECT *, series_min != label_min OR series_max != label_max AS mismatch,
    greatest(abs(series_min - label_min), abs(
        if(series_max = series_min, series_min + 1, series_max) - if(label_max = label_min, label_min + 1, label_max)
    )) AS max_price_error
FROM ranges"""

LAST_VALUE_BASELINE_METRICS = f"""WITH {SERIES_CTE}
SELECT symbol, count(*) AS n_test, {ERROR_METRICS}
FROM (SELECT *, close_price AS y, close_price - previous_close AS e FROM series)
WHERE n >= 62 AND seq_no > 60 + floor((n - 60) * 0.8::DOUBLE)
GROUP BY symbol"""

SERIES_READINESS_REPORT = f"""WITH {_FIELDS_CTE}, {_READINESS_CTES}
SELECT symbol, target_column, n_values, status,
    CASE WHEN status = 'ready' THEN k::BIGINT END AS n_train,
    CASE WHEN status = 'ready' THEN n - k::BIGINT END AS n_test
FROM assessed"""

PREPARE_SAMPLE_TABLES = f"""WITH {_FIELDS_CTE}, {_READINESS_CTES},
scaled AS (
    SELECT symbol, bar_time, value, sequence_length, k,
        row_number() OVER (whole ORDER BY bar_time, bar_id) - sequence_length AS sample_no,
        (value - min(value) OVER whole) / coalesce(nullif(max(value) OVER whole - min(value) OVER whole, 0), 1) AS x
    FROM chosen JOIN assessed USING (symbol) WHERE status = 'ready'
    WINDOW whole AS (PARTITION BY symbol))
SELECT symbol, sample_no, if(sample_no <= k, 'train', 'test') AS dataset, bar_time,
    list(x) OVER (PARTITION BY symbol ORDER BY sample_no
        ROWS BETWEEN sequence_length PRECEDING AND 1 PRECEDING) AS sequence,
    x AS target, value AS target_unscaled
FROM scaled QUALIFY sample_no >= 1"""
