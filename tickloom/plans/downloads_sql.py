"""DuckDB SQL reference implementations of the download jobs."""

from tickloom.plans.prices_sql import PREPARE_SAMPLE_TABLES

_COLUMN_NAMES_CTES = """
named AS (
    SELECT download_id, column_no::INT AS column_no, coalesce(
        trim(array_to_string(list_filter(headers[column_no], lambda level: level != ''), '_'), '_'), ''
    ) AS column_name
    FROM (SELECT *, generate_subscripts(headers, 1) AS column_no FROM price_downloads)),
lines AS (SELECT download_id, generate_subscripts(cells, 1) AS line_no, unnest(cells) AS line FROM price_downloads)"""

_INGESTED_CTES = rf"""{_COLUMN_NAMES_CTES},
located AS (
    SELECT download_id, symbol, fetched_at, len(cells) AS n_rows,
        count(*) FILTER (starts_with(lower(column_name), 'close_')) AS n_prefixed,
        min(column_no) FILTER (column_name = 'Date') AS date_no,
        coalesce(min(column_no) FILTER (column_name = 'Close'),
            if(n_prefixed = 1, min(column_no) FILTER (starts_with(lower(column_name), 'close_')), NULL)) AS target_no
    FROM price_downloads LEFT JOIN named USING (download_id) GROUP BY 1, 2, 3, 4),
parsed AS (
    SELECT download_id, line_no, line[date_no] AS date_text,
        CASE WHEN regexp_full_match(date_text, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_cast(date_text AS TIMESTAMP) END AS bar_time,
        CASE WHEN regexp_full_match(line[target_no], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(line[target_no] AS DOUBLE)) THEN try_cast(line[target_no] AS DOUBLE) END AS price
    FROM lines JOIN located USING (download_id)),
judged AS (
    SELECT download_id, count(price) AS n_prices,
        CASE WHEN target_no IS NULL THEN if(n_prefixed = 0, 'no_target', 'ambiguous_target')
            WHEN bool_or(date_text != '' AND bar_time IS NULL) THEN 'bad_date'
            WHEN count(price) = 0 THEN 'empty' ELSE 'ok' END AS status
    FROM located LEFT JOIN parsed USING (download_id) GROUP BY download_id, target_no, n_prefixed),
ingested AS (
    SELECT download_id, row_number() OVER (PARTITION BY download_id ORDER BY bar_time NULLS LAST, line_no) AS seq_no,
        symbol, bar_time, price AS close_price, fetched_at
    FROM parsed JOIN judged USING (download_id) JOIN located USING (download_id)
    WHERE status = 'ok' AND price IS NOT NULL)"""

FLATTEN_DOWNLOAD_HEADERS = f"""WITH {_COLUMN_NAMES_CTES}
SELECT download_id, column_no, column_name, count(*) FILTER (line[column_no] != '') AS n_values
FROM named LEFT JOIN lines USING (download_id) GROUP BY ALL"""

VALIDATE_PRICE_DOWNLOADS = f"""WITH {_INGESTED_CTES}
SELECT located.download_id, symbol, column_name AS target_column, date_no IS NOT NULL AS has_date,
    n_rows, n_prices, status
FROM located JOIN judged USING (download_id)
LEFT JOIN named ON named.download_id = located.download_id AND column_no = target_no"""

INGEST_PRICE_DOWNLOADS = (
    f"WITH {_INGESTED_CTES} SELECT * EXCLUDE (fetched_at) FROM ingested"
)

UPSERT_PRICE_HISTORY = f"""WITH {_INGESTED_CTES}
SELECT symbol, bar_time, close_price, fetched_at, origin FROM (
    SELECT symbol, bar_time, close_price, fetched_at, 'bar' AS origin, bar_id AS id, 0 AS seq_no
    FROM price_bars WHERE isfinite(close_price)
    UNION ALL SELECT symbol, bar_time, close_price, fetched_at, 'download', download_id, seq_no FROM ingested)
WHERE bar_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, bar_time ORDER BY fetched_at DESC, origin = 'bar', id DESC, seq_no DESC) = 1"""

_LATEST_FIELDS_SQL = ", ".join(
    f"arg_max({field}, (fetched_at, bar_id)) FILTER (isfinite({field})) AS {field}"
    for field in ("open_price", "high_price", "low_price", "volume")
)

PREPARE_HISTORY_SAMPLES = f"""WITH history AS ({UPSERT_PRICE_HISTORY}),
corrected AS (SELECT symbol, bar_time, {_LATEST_FIELDS_SQL} FROM price_bars GROUP BY ALL)
SELECT * FROM (
    WITH price_bars AS (SELECT *, 0 AS bar_id FROM history FULL JOIN corrected USING (symbol, bar_time))
    SELECT * FROM ({PREPARE_SAMPLE_TABLES}))"""
