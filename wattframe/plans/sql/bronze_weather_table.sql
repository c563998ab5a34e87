-- Newest version of every site-hour in the bronze weather table.
WITH wm AS (
    SELECT partition, "offset", decode(key) AS message_key, timezone('UTC', "timestamp") AS message_ts, decode(value) AS v
    FROM weather_messages
),
wj AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM wm),
wf AS (
    SELECT partition, "offset", message_key, message_ts,
        TRY_CAST(json_extract_string(o, '$.month') AS DOUBLE) AS month_d,
        json_extract_string(o, '$.site_id') AS site_id,
        COALESCE(try_strptime(json_extract_string(o, '$.timestamp'), '%Y-%m-%dT%H:%M:%S'), try_strptime(json_extract_string(o, '$.timestamp'), '%Y-%m-%d %H:%M:%S')) AS ts,
        CASE WHEN isfinite(TRY_CAST(json_extract_string(o, '$.air_temperature') AS DOUBLE)) THEN TRY_CAST(json_extract_string(o, '$.air_temperature') AS DOUBLE) END AS air_temperature,
        CASE WHEN isfinite(TRY_CAST(json_extract_string(o, '$.cloud_coverage') AS DOUBLE)) THEN TRY_CAST(json_extract_string(o, '$.cloud_coverage') AS DOUBLE) END AS cloud_coverage,
        CASE WHEN isfinite(TRY_CAST(json_extract_string(o, '$.dew_temperature') AS DOUBLE)) THEN TRY_CAST(json_extract_string(o, '$.dew_temperature') AS DOUBLE) END AS dew_temperature,
        CASE WHEN isfinite(TRY_CAST(json_extract_string(o, '$.sea_level_pressure') AS DOUBLE)) THEN TRY_CAST(json_extract_string(o, '$.sea_level_pressure') AS DOUBLE) END AS sea_level_pressure,
        CASE WHEN isfinite(TRY_CAST(json_extract_string(o, '$.wind_direction') AS DOUBLE)) THEN TRY_CAST(json_extract_string(o, '$.wind_direction') AS DOUBLE) END AS wind_direction,
        CASE WHEN isfinite(TRY_CAST(json_extract_string(o, '$.wind_speed') AS DOUBLE)) THEN TRY_CAST(json_extract_string(o, '$.wind_speed') AS DOUBLE) END AS wind_speed,
        TRY_CAST(json_extract_string(o, '$.weather_ts') AS DOUBLE) AS wts_d,
        CASE WHEN isfinite(TRY_CAST(json_extract_string(o, '$.season_peak') AS DOUBLE)) THEN TRY_CAST(json_extract_string(o, '$.season_peak') AS DOUBLE) END AS season_peak
    FROM wj
),
parsed AS (
    SELECT partition, "offset", message_key, message_ts,
        CASE WHEN isfinite(month_d) AND month_d = floor(month_d) THEN CAST(month_d AS INTEGER) END AS month,
        site_id, ts AS "timestamp", air_temperature, cloud_coverage, dew_temperature, sea_level_pressure, wind_direction, wind_speed,
        CAST(wts_d AS BIGINT) AS weather_ts, season_peak,
        timezone('UTC', to_timestamp(CAST(wts_d AS BIGINT))) AS event_time
    FROM wf
    WHERE site_id IS NOT NULL AND ts IS NOT NULL AND isfinite(wts_d) AND wts_d = floor(wts_d)
      AND air_temperature IS NOT NULL AND cloud_coverage IS NOT NULL AND dew_temperature IS NOT NULL AND sea_level_pressure IS NOT NULL AND wind_direction IS NOT NULL AND wind_speed IS NOT NULL AND season_peak IS NOT NULL
),
bronze AS (SELECT *, CAST("timestamp" AS DATE) AS date, CAST(hour("timestamp") AS INTEGER) AS hour, CASE WHEN hour("timestamp") < 6 THEN '00-06' WHEN hour("timestamp") < 12 THEN '06-12' WHEN hour("timestamp") < 18 THEN '12-18' ELSE '18-24' END AS hour_block, site_id || '|' || strftime("timestamp", '%Y-%m-%d %H:%M:%S') AS weather_record_key FROM parsed),
newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY weather_record_key ORDER BY event_time DESC, message_ts DESC, partition DESC, "offset" DESC) AS rn FROM bronze
    ) WHERE rn = 1
)
SELECT weather_record_key, partition, "offset", message_key, message_ts, month, site_id, "timestamp", air_temperature, cloud_coverage, dew_temperature, sea_level_pressure, wind_direction, wind_speed, weather_ts, season_peak, event_time, date, hour, hour_block FROM newest
