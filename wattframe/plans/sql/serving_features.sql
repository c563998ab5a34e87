-- Complete live blocks fanned out to every building of their site, inputs all known.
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
first_hours AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY site_id, "timestamp" ORDER BY message_ts, partition, "offset") AS rn FROM parsed
    ) WHERE rn = 1
),
complete_blocks AS (
    SELECT site_id, CAST("timestamp" AS DATE) AS date, CASE WHEN hour("timestamp") < 6 THEN '00-06' WHEN hour("timestamp") < 12 THEN '06-12' WHEN hour("timestamp") < 18 THEN '12-18' ELSE '18-24' END AS hour_block,
        avg(CAST(air_temperature AS DECIMAL(30,10))) AS avg_air_temperature_6h, avg(CAST(cloud_coverage AS DECIMAL(30,10))) AS avg_cloud_coverage_6h, avg(CAST(dew_temperature AS DECIMAL(30,10))) AS avg_dew_temperature_6h, avg(CAST(sea_level_pressure AS DECIMAL(30,10))) AS avg_sea_level_pressure_6h, avg(CAST(wind_direction AS DECIMAL(30,10))) AS avg_wind_direction_6h, avg(CAST(wind_speed AS DECIMAL(30,10))) AS avg_wind_speed_6h,
        MAX(season_peak) AS season_peak, MAX(event_time) AS event_time, CAST(COUNT(*) AS BIGINT) AS weather_rows_in_block
    FROM first_hours GROUP BY 1, 2, 3
    HAVING COUNT(*) >= 6
),
blocks AS (
    SELECT *, CAST(date AS TIMESTAMP) + to_hours(CAST(substr(hour_block, 1, 2) AS INTEGER)) AS wdw_start,
        CAST(date AS TIMESTAMP) + to_hours(CAST(substr(hour_block, 1, 2) AS INTEGER) + 6) AS wdw_end,
        site_id || '|' || strftime(date, '%Y-%m-%d') || '|' || hour_block AS record_key
    FROM complete_blocks
),
dim AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY building_id ORDER BY row_id COLLATE "C") AS rn FROM building_info
    ) WHERE rn = 1
),
fanned AS (
    SELECT d.building_id, k.date, k.hour_block, k.site_id, d.primary_use,
        CAST(d.floor_count AS DOUBLE) AS floor_count, CAST(d.latent_y AS DOUBLE) AS latent_y,
        CAST(d.latent_s AS DOUBLE) AS latent_s, CAST(d.latent_r AS DOUBLE) AS latent_r,
        k.avg_air_temperature_6h, k.avg_cloud_coverage_6h, k.avg_dew_temperature_6h, k.avg_sea_level_pressure_6h, k.avg_wind_direction_6h, k.avg_wind_speed_6h, k.season_peak,
        CASE WHEN isodow(k.date) >= 6 THEN 1.0 ELSE 0.0 END AS is_weekend,
        k.event_time, k.weather_rows_in_block
    FROM blocks k JOIN dim d ON d.site_id = k.site_id
)
SELECT * FROM fanned b WHERE b.building_id IS NOT NULL AND b.site_id IS NOT NULL AND b.date IS NOT NULL AND b.hour_block IS NOT NULL AND b.primary_use IS NOT NULL AND NOT isnan(b.latent_y) AND NOT isnan(b.latent_s) AND NOT isnan(b.latent_r) AND NOT isnan(b.avg_air_temperature_6h) AND NOT isnan(b.avg_cloud_coverage_6h) AND NOT isnan(b.avg_dew_temperature_6h) AND NOT isnan(b.season_peak) AND NOT isnan(b.floor_count)
