-- Frequency-ordered index of each value of the three categorical inputs.
WITH rows AS (
    SELECT DISTINCT site_id, timezone('UTC', "timestamp") AS ts, air_temperature, cloud_coverage, dew_temperature, sea_level_pressure, wind_direction, wind_speed
    FROM weather_hourly WHERE "timestamp" IS NOT NULL
),
site_means AS (
    SELECT site_id, avg(CAST(air_temperature AS DECIMAL(30,10))) AS s_air_temperature, avg(CAST(cloud_coverage AS DECIMAL(30,10))) AS s_cloud_coverage, avg(CAST(dew_temperature AS DECIMAL(30,10))) AS s_dew_temperature, avg(CAST(sea_level_pressure AS DECIMAL(30,10))) AS s_sea_level_pressure, avg(CAST(wind_direction AS DECIMAL(30,10))) AS s_wind_direction, avg(CAST(wind_speed AS DECIMAL(30,10))) AS s_wind_speed FROM rows GROUP BY site_id
),
global_means AS (
    SELECT avg(CAST(air_temperature AS DECIMAL(30,10))) AS g_air_temperature, avg(CAST(cloud_coverage AS DECIMAL(30,10))) AS g_cloud_coverage, avg(CAST(dew_temperature AS DECIMAL(30,10))) AS g_dew_temperature, avg(CAST(sea_level_pressure AS DECIMAL(30,10))) AS g_sea_level_pressure, avg(CAST(wind_direction AS DECIMAL(30,10))) AS g_wind_direction, avg(CAST(wind_speed AS DECIMAL(30,10))) AS g_wind_speed FROM rows
),
imputed AS (
    SELECT r.site_id, r.ts AS "timestamp",
        CAST(round(CAST(CAST(COALESCE(r.air_temperature, avg(CAST(r.air_temperature AS DECIMAL(30,10))) OVER (PARTITION BY r.site_id, CAST(r.ts AS DATE)), s.s_air_temperature, g.g_air_temperature) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS air_temperature,
        CAST(round(CAST(CAST(COALESCE(r.cloud_coverage, avg(CAST(r.cloud_coverage AS DECIMAL(30,10))) OVER (PARTITION BY r.site_id, CAST(r.ts AS DATE)), s.s_cloud_coverage, g.g_cloud_coverage) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS cloud_coverage,
        CAST(round(CAST(CAST(COALESCE(r.dew_temperature, avg(CAST(r.dew_temperature AS DECIMAL(30,10))) OVER (PARTITION BY r.site_id, CAST(r.ts AS DATE)), s.s_dew_temperature, g.g_dew_temperature) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS dew_temperature,
        CAST(round(CAST(CAST(COALESCE(r.sea_level_pressure, avg(CAST(r.sea_level_pressure AS DECIMAL(30,10))) OVER (PARTITION BY r.site_id, CAST(r.ts AS DATE)), s.s_sea_level_pressure, g.g_sea_level_pressure) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS sea_level_pressure,
        CAST(round(CAST(CAST(COALESCE(r.wind_direction, avg(CAST(r.wind_direction AS DECIMAL(30,10))) OVER (PARTITION BY r.site_id, CAST(r.ts AS DATE)), s.s_wind_direction, g.g_wind_direction) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS wind_direction,
        CAST(round(CAST(CAST(COALESCE(r.wind_speed, avg(CAST(r.wind_speed AS DECIMAL(30,10))) OVER (PARTITION BY r.site_id, CAST(r.ts AS DATE)), s.s_wind_speed, g.g_wind_speed) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS wind_speed
    FROM rows r LEFT JOIN site_means s USING (site_id) CROSS JOIN global_means g
),
site_months AS (
    SELECT site_id, CAST(month("timestamp") AS INTEGER) AS month, avg(air_temperature) AS avg_air_temp
    FROM imputed GROUP BY 1, 2
),
ranked AS (
    SELECT site_id, month, avg_air_temp,
        row_number() OVER (PARTITION BY site_id ORDER BY avg_air_temp DESC NULLS LAST, month) AS hot,
        row_number() OVER (PARTITION BY site_id ORDER BY avg_air_temp ASC NULLS LAST, month) AS cold
    FROM site_months
),
extremes AS (
    SELECT site_id, 'hot' AS kind, CAST(hot AS INTEGER) AS rank, month, avg_air_temp FROM ranked WHERE hot <= 3
    UNION ALL
    SELECT site_id, 'cold' AS kind, CAST(cold AS INTEGER) AS rank, month, avg_air_temp FROM ranked WHERE cold <= 3
),
peaks AS (
    SELECT DISTINCT site_id, month, 1 AS season_peak FROM extremes
),
exported AS (
    SELECT i.site_id, i."timestamp", i.air_temperature, i.cloud_coverage, i.dew_temperature, i.sea_level_pressure, i.wind_direction, i.wind_speed,
        CAST(month(i."timestamp") AS INTEGER) AS month,
        CAST(COALESCE(p.season_peak, 0) AS INTEGER) AS season_peak
    FROM imputed i LEFT JOIN peaks p ON p.site_id = i.site_id AND p.month = month(i."timestamp")
),
weather_blocks AS (
    SELECT site_id, CAST("timestamp" AS DATE) AS date,
        CASE WHEN hour("timestamp") < 6 THEN '00-06' WHEN hour("timestamp") < 12 THEN '06-12'
             WHEN hour("timestamp") < 18 THEN '12-18' ELSE '18-24' END AS hour_block,
        avg(CAST(air_temperature AS DECIMAL(30,10))) AS avg_air_temperature_6h, avg(CAST(cloud_coverage AS DECIMAL(30,10))) AS avg_cloud_coverage_6h, avg(CAST(dew_temperature AS DECIMAL(30,10))) AS avg_dew_temperature_6h, avg(CAST(sea_level_pressure AS DECIMAL(30,10))) AS avg_sea_level_pressure_6h, avg(CAST(wind_direction AS DECIMAL(30,10))) AS avg_wind_direction_6h, avg(CAST(wind_speed AS DECIMAL(30,10))) AS avg_wind_speed_6h,
        CAST(max(season_peak) AS DOUBLE) AS season_peak
    FROM exported GROUP BY 1, 2, 3
),
readings AS (
    SELECT DISTINCT building_id, timezone('UTC', ts) AS t, value, row_id
    FROM meter_readings WHERE ts IS NOT NULL
),
meter_blocks AS (
    SELECT building_id, CAST(t AS DATE) AS date,
        CASE WHEN hour(t) < 6 THEN '00-06' WHEN hour(t) < 12 THEN '06-12'
             WHEN hour(t) < 18 THEN '12-18' ELSE '18-24' END AS hour_block,
        SUM(value) AS energy_6h
    FROM readings GROUP BY 1, 2, 3
),
dim AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY building_id ORDER BY row_id COLLATE "C") AS rn FROM building_info
    ) WHERE rn = 1
),
learning AS (
    SELECT m.building_id, m.date, m.hour_block, d.site_id, d.primary_use, d.square_feet, d.floor_count, d.year_built,
        d.latent_y, d.latent_s, d.latent_r, w.avg_air_temperature_6h, w.avg_cloud_coverage_6h, w.avg_dew_temperature_6h, w.avg_sea_level_pressure_6h, w.avg_wind_direction_6h, w.avg_wind_speed_6h, w.season_peak,
        CASE WHEN isodow(m.date) >= 6 THEN 1.0 ELSE 0.0 END AS is_weekend,
        m.energy_6h
    FROM meter_blocks m
    JOIN dim d ON d.building_id = m.building_id
    JOIN weather_blocks w ON w.site_id = d.site_id AND w.date = m.date AND w.hour_block = m.hour_block
),
outliers AS (
    SELECT building_id, CAST(COUNT(*) AS BIGINT) AS days_above_threshold, MAX(daily) AS max_daily_energy, AVG(daily) AS avg_daily_energy
    FROM (SELECT building_id, date, SUM(energy_6h) AS daily FROM learning WHERE site_id = '13' GROUP BY 1, 2)
    WHERE daily >= 1e8
    GROUP BY building_id
),
kept AS (
    SELECT * FROM learning WHERE building_id NOT IN (SELECT building_id FROM outliers)
),
freq AS (
    SELECT 'hour_block' AS column_name, hour_block AS value, CAST(COUNT(*) AS BIGINT) AS frequency FROM kept WHERE hour_block IS NOT NULL GROUP BY hour_block
    UNION ALL
    SELECT 'primary_use' AS column_name, primary_use AS value, CAST(COUNT(*) AS BIGINT) AS frequency FROM kept WHERE primary_use IS NOT NULL GROUP BY primary_use
    UNION ALL
    SELECT 'site_id' AS column_name, site_id AS value, CAST(COUNT(*) AS BIGINT) AS frequency FROM kept WHERE site_id IS NOT NULL GROUP BY site_id
),
indexed AS (
    SELECT column_name, value, frequency,
        CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value ASC) - 1 AS INTEGER) AS category_index
    FROM freq
),
sizes AS (SELECT column_name, COUNT(*) AS k FROM indexed GROUP BY column_name)
SELECT * FROM indexed
