-- Predicted energy per building and day over the latest block versions.
WITH fm AS (
    SELECT partition, "offset", timezone('UTC', "timestamp") AS message_ts, decode(value) AS v FROM block_forecast_messages
),
fj AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM fm),
ff AS (
    SELECT partition, "offset", message_ts,
        json_extract_string(o, '$.record_key') AS record_key,
        timezone('UTC', TRY_CAST(json_extract_string(o, '$.wdw_start') AS TIMESTAMPTZ)) AS wdw_start,
        timezone('UTC', TRY_CAST(json_extract_string(o, '$.wdw_end') AS TIMESTAMPTZ)) AS wdw_end,
        CAST(try_strptime(json_extract_string(o, '$.date'), '%Y-%m-%d') AS DATE) AS date,
        json_extract_string(o, '$.hour_block') AS hour_block,
        json_extract_string(o, '$.building_id') AS building_id,
        json_extract_string(o, '$.site_id') AS site_id,
        TRY_CAST(json_extract_string(o, '$.energy_consumption_6h') AS DOUBLE) AS energy_consumption_6h,
        timezone('UTC', TRY_CAST(json_extract_string(o, '$.event_time') AS TIMESTAMPTZ)) AS event_time,
        TRY_CAST(json_extract_string(o, '$.weather_rows_in_block') AS DOUBLE) AS wr
    FROM fj
),
decoded AS (
    SELECT partition, "offset", message_ts, record_key, wdw_start, wdw_end, date, hour_block, building_id, site_id,
        energy_consumption_6h, event_time,
        CASE WHEN isfinite(wr) AND wr = floor(wr) THEN CAST(wr AS BIGINT) END AS weather_rows_in_block
    FROM ff
    WHERE record_key IS NOT NULL AND site_id IS NOT NULL AND building_id IS NOT NULL AND date IS NOT NULL
      AND hour_block IS NOT NULL AND event_time IS NOT NULL
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY message_ts DESC, partition DESC, "offset" DESC) AS rn FROM decoded
    ) WHERE rn = 1
)
SELECT site_id, building_id, date, SUM(COALESCE(energy_consumption_6h, 0.0)) AS predicted_daily, CAST(COUNT(*) AS BIGINT) AS block_count FROM latest GROUP BY 1, 2, 3
