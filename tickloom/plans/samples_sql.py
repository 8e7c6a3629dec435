"""DuckDB SQL equivalents of the sample jobs."""

# True for a JSON value x that is a number within the range of 32-bit floats.
IS_FLOAT = "json_type(x) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND coalesce(isfinite(try_cast(x AS FLOAT)), false)"

LOADED_SAMPLES_CTES = f"""
newest AS (SELECT * FROM stored_samples QUALIFY data_version = max(data_version) OVER (PARTITION BY symbol)),
split AS (SELECT *, json_extract(if(json_valid(sequence), sequence, '[]'), '$[*]') AS elements FROM newest),
loaded AS (
    SELECT symbol, dataset,
        row_number() OVER (PARTITION BY symbol, dataset ORDER BY bar_time, sample_id) AS sample_no,
        sample_id, data_version, bar_time, elements::DOUBLE[]::FLOAT[] AS sequence, target,
        CASE WHEN bool_and(coalesce(isfinite(target_unscaled), false)) OVER (PARTITION BY symbol)
            THEN target_unscaled END AS target_unscaled
    FROM split
    WHERE dataset IN ('train', 'test') AND isfinite(target)
        AND list_bool_and(list_transform(elements, lambda x: {IS_FLOAT})))"""

_CHANGE_FEED_CTES = """
snapshots AS (
    SELECT *, lag(data_version) OVER (PARTITION BY symbol ORDER BY data_version) AS earlier
    FROM (SELECT DISTINCT symbol, data_version FROM stored_samples)),
packed AS (
    SELECT symbol, data_version, sample_id, struct_pack(dataset, bar_time, sequence, target, target_unscaled) AS payload
    FROM stored_samples),
pairs AS (
    SELECT symbol, data_version, sample_id, before.payload AS was, packed.payload AS now
    FROM packed FULL JOIN (
        SELECT snapshots.symbol, snapshots.data_version, sample_id, payload
        FROM snapshots JOIN packed ON packed.symbol = snapshots.symbol AND packed.data_version = earlier
    ) AS before USING (symbol, data_version, sample_id)),
feed AS (
    SELECT symbol, data_version, sample_id, 'insert' AS change_type, now AS payload FROM pairs WHERE was IS NULL
    UNION ALL SELECT symbol, data_version, sample_id, 'delete', was FROM pairs WHERE now IS NULL
    UNION ALL SELECT symbol, data_version, sample_id,
        unnest(['update_preimage', 'update_postimage']), unnest([was, now])
    FROM pairs WHERE was IS NOT NULL AND now IS NOT NULL AND was IS DISTINCT FROM now)"""

LOAD_SAMPLE_TABLES = f"WITH {LOADED_SAMPLES_CTES} SELECT * FROM loaded"

VALIDATION_TAIL_SPLIT = f"""WITH {LOADED_SAMPLES_CTES}
SELECT symbol, sample_no, sample_id,
    if(sample_no <= floor(count(*) OVER (PARTITION BY symbol) * 0.9::DOUBLE), 'fit', 'validation') AS subset, target
FROM loaded WHERE dataset = 'train'"""

FIT_LABEL_SCALERS = f"""WITH {LOADED_SAMPLES_CTES}
SELECT symbol, data_version, count(*) AS n_labels, min(target_unscaled) AS label_min, max(target_unscaled) AS label_max,
    if(label_min = label_max, 1, label_max - label_min) AS label_range
FROM loaded GROUP BY symbol, data_version"""

SAMPLE_CHANGE_FEED = f"WITH {_CHANGE_FEED_CTES} SELECT symbol, data_version, sample_id, change_type, payload.* FROM feed"

MERGE_SAMPLE_CHANGES = f"""WITH {_CHANGE_FEED_CTES},
versions AS (
    SELECT symbol, sample_id, max(data_version) FILTER (change_type = 'insert') AS inserted_version,
        max(data_version) FILTER (change_type IN ('insert', 'update_postimage')) AS changed_version
    FROM feed GROUP BY ALL)
SELECT symbol, sample_id, dataset, bar_time, sequence, target, target_unscaled, inserted_version, changed_version
FROM stored_samples JOIN versions USING (symbol, sample_id)
QUALIFY data_version = max(data_version) OVER (PARTITION BY symbol)"""
