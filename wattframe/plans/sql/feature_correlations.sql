-- Pearson correlation of every ordered pair of 15 learning-table columns.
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
x AS (
    SELECT
        CAST(square_feet AS DOUBLE) AS square_feet,
        CAST(floor_count AS DOUBLE) AS floor_count,
        CAST(year_built AS DOUBLE) AS year_built,
        CAST(latent_y AS DOUBLE) AS latent_y,
        CAST(latent_s AS DOUBLE) AS latent_s,
        CAST(latent_r AS DOUBLE) AS latent_r,
        CAST(avg_air_temperature_6h AS DOUBLE) AS avg_air_temperature_6h,
        CAST(avg_cloud_coverage_6h AS DOUBLE) AS avg_cloud_coverage_6h,
        CAST(avg_dew_temperature_6h AS DOUBLE) AS avg_dew_temperature_6h,
        CAST(avg_sea_level_pressure_6h AS DOUBLE) AS avg_sea_level_pressure_6h,
        CAST(avg_wind_direction_6h AS DOUBLE) AS avg_wind_direction_6h,
        CAST(avg_wind_speed_6h AS DOUBLE) AS avg_wind_speed_6h,
        CAST(season_peak AS DOUBLE) AS season_peak,
        CAST(energy_6h AS DOUBLE) AS energy_6h,
        CASE WHEN energy_6h > -1 THEN ln(1 + energy_6h) END AS log_energy_6h
    FROM learning
),
moments AS (
    SELECT 'square_feet' AS col_a, 'square_feet' AS col_b, covar_samp(x.square_feet, x.square_feet) FILTER (WHERE x.square_feet IS NOT NULL AND x.square_feet IS NOT NULL) AS c, var_samp(x.square_feet) FILTER (WHERE x.square_feet IS NOT NULL AND x.square_feet IS NOT NULL) AS va, var_samp(x.square_feet) FILTER (WHERE x.square_feet IS NOT NULL AND x.square_feet IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'square_feet' AS col_a, 'floor_count' AS col_b, covar_samp(x.square_feet, x.floor_count) FILTER (WHERE x.square_feet IS NOT NULL AND x.floor_count IS NOT NULL) AS c, var_samp(x.square_feet) FILTER (WHERE x.square_feet IS NOT NULL AND x.floor_count IS NOT NULL) AS va, var_samp(x.floor_count) FILTER (WHERE x.square_feet IS NOT NULL AND x.floor_count IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'square_feet' AS col_a, 'year_built' AS col_b, covar_samp(x.square_feet, x.year_built) FILTER (WHERE x.square_feet IS NOT NULL AND x.year_built IS NOT NULL) AS c, var_samp(x.square_feet) FILTER (WHERE x.square_feet IS NOT NULL AND x.year_built IS NOT NULL) AS va, var_samp(x.year_built) FILTER (WHERE x.square_feet IS NOT NULL AND x.year_built IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'square_feet' AS col_a, 'latent_y' AS col_b, covar_samp(x.square_feet, x.latent_y) FILTER (WHERE x.square_feet IS NOT NULL AND x.latent_y IS NOT NULL) AS c, var_samp(x.square_feet) FILTER (WHERE x.square_feet IS NOT NULL AND x.latent_y IS NOT NULL) AS va, var_samp(x.latent_y) FILTER (WHERE x.square_feet IS NOT NULL AND x.latent_y IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'square_feet' AS col_a, 'latent_s' AS col_b, covar_samp(x.square_feet, x.latent_s) FILTER (WHERE x.square_feet IS NOT NULL AND x.latent_s IS NOT NULL) AS c, var_samp(x.square_feet) FILTER (WHERE x.square_feet IS NOT NULL AND x.latent_s IS NOT NULL) AS va, var_samp(x.latent_s) FILTER (WHERE x.square_feet IS NOT NULL AND x.latent_s IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'square_feet' AS col_a, 'latent_r' AS col_b, covar_samp(x.square_feet, x.latent_r) FILTER (WHERE x.square_feet IS NOT NULL AND x.latent_r IS NOT NULL) AS c, var_samp(x.square_feet) FILTER (WHERE x.square_feet IS NOT NULL AND x.latent_r IS NOT NULL) AS va, var_samp(x.latent_r) FILTER (WHERE x.square_feet IS NOT NULL AND x.latent_r IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'square_feet' AS col_a, 'avg_air_temperature_6h' AS col_b, covar_samp(x.square_feet, x.avg_air_temperature_6h) FILTER (WHERE x.square_feet IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS c, var_samp(x.square_feet) FILTER (WHERE x.square_feet IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.square_feet IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'square_feet' AS col_a, 'avg_cloud_coverage_6h' AS col_b, covar_samp(x.square_feet, x.avg_cloud_coverage_6h) FILTER (WHERE x.square_feet IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS c, var_samp(x.square_feet) FILTER (WHERE x.square_feet IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS va, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.square_feet IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'square_feet' AS col_a, 'avg_dew_temperature_6h' AS col_b, covar_samp(x.square_feet, x.avg_dew_temperature_6h) FILTER (WHERE x.square_feet IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS c, var_samp(x.square_feet) FILTER (WHERE x.square_feet IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.square_feet IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'square_feet' AS col_a, 'avg_sea_level_pressure_6h' AS col_b, covar_samp(x.square_feet, x.avg_sea_level_pressure_6h) FILTER (WHERE x.square_feet IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS c, var_samp(x.square_feet) FILTER (WHERE x.square_feet IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS va, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.square_feet IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'square_feet' AS col_a, 'avg_wind_direction_6h' AS col_b, covar_samp(x.square_feet, x.avg_wind_direction_6h) FILTER (WHERE x.square_feet IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS c, var_samp(x.square_feet) FILTER (WHERE x.square_feet IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS va, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.square_feet IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'square_feet' AS col_a, 'avg_wind_speed_6h' AS col_b, covar_samp(x.square_feet, x.avg_wind_speed_6h) FILTER (WHERE x.square_feet IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS c, var_samp(x.square_feet) FILTER (WHERE x.square_feet IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS va, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.square_feet IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'square_feet' AS col_a, 'season_peak' AS col_b, covar_samp(x.square_feet, x.season_peak) FILTER (WHERE x.square_feet IS NOT NULL AND x.season_peak IS NOT NULL) AS c, var_samp(x.square_feet) FILTER (WHERE x.square_feet IS NOT NULL AND x.season_peak IS NOT NULL) AS va, var_samp(x.season_peak) FILTER (WHERE x.square_feet IS NOT NULL AND x.season_peak IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'square_feet' AS col_a, 'energy_6h' AS col_b, covar_samp(x.square_feet, x.energy_6h) FILTER (WHERE x.square_feet IS NOT NULL AND x.energy_6h IS NOT NULL) AS c, var_samp(x.square_feet) FILTER (WHERE x.square_feet IS NOT NULL AND x.energy_6h IS NOT NULL) AS va, var_samp(x.energy_6h) FILTER (WHERE x.square_feet IS NOT NULL AND x.energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'square_feet' AS col_a, 'log_energy_6h' AS col_b, covar_samp(x.square_feet, x.log_energy_6h) FILTER (WHERE x.square_feet IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS c, var_samp(x.square_feet) FILTER (WHERE x.square_feet IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS va, var_samp(x.log_energy_6h) FILTER (WHERE x.square_feet IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'floor_count' AS col_a, 'square_feet' AS col_b, covar_samp(x.floor_count, x.square_feet) FILTER (WHERE x.floor_count IS NOT NULL AND x.square_feet IS NOT NULL) AS c, var_samp(x.floor_count) FILTER (WHERE x.floor_count IS NOT NULL AND x.square_feet IS NOT NULL) AS va, var_samp(x.square_feet) FILTER (WHERE x.floor_count IS NOT NULL AND x.square_feet IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'floor_count' AS col_a, 'floor_count' AS col_b, covar_samp(x.floor_count, x.floor_count) FILTER (WHERE x.floor_count IS NOT NULL AND x.floor_count IS NOT NULL) AS c, var_samp(x.floor_count) FILTER (WHERE x.floor_count IS NOT NULL AND x.floor_count IS NOT NULL) AS va, var_samp(x.floor_count) FILTER (WHERE x.floor_count IS NOT NULL AND x.floor_count IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'floor_count' AS col_a, 'year_built' AS col_b, covar_samp(x.floor_count, x.year_built) FILTER (WHERE x.floor_count IS NOT NULL AND x.year_built IS NOT NULL) AS c, var_samp(x.floor_count) FILTER (WHERE x.floor_count IS NOT NULL AND x.year_built IS NOT NULL) AS va, var_samp(x.year_built) FILTER (WHERE x.floor_count IS NOT NULL AND x.year_built IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'floor_count' AS col_a, 'latent_y' AS col_b, covar_samp(x.floor_count, x.latent_y) FILTER (WHERE x.floor_count IS NOT NULL AND x.latent_y IS NOT NULL) AS c, var_samp(x.floor_count) FILTER (WHERE x.floor_count IS NOT NULL AND x.latent_y IS NOT NULL) AS va, var_samp(x.latent_y) FILTER (WHERE x.floor_count IS NOT NULL AND x.latent_y IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'floor_count' AS col_a, 'latent_s' AS col_b, covar_samp(x.floor_count, x.latent_s) FILTER (WHERE x.floor_count IS NOT NULL AND x.latent_s IS NOT NULL) AS c, var_samp(x.floor_count) FILTER (WHERE x.floor_count IS NOT NULL AND x.latent_s IS NOT NULL) AS va, var_samp(x.latent_s) FILTER (WHERE x.floor_count IS NOT NULL AND x.latent_s IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'floor_count' AS col_a, 'latent_r' AS col_b, covar_samp(x.floor_count, x.latent_r) FILTER (WHERE x.floor_count IS NOT NULL AND x.latent_r IS NOT NULL) AS c, var_samp(x.floor_count) FILTER (WHERE x.floor_count IS NOT NULL AND x.latent_r IS NOT NULL) AS va, var_samp(x.latent_r) FILTER (WHERE x.floor_count IS NOT NULL AND x.latent_r IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'floor_count' AS col_a, 'avg_air_temperature_6h' AS col_b, covar_samp(x.floor_count, x.avg_air_temperature_6h) FILTER (WHERE x.floor_count IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS c, var_samp(x.floor_count) FILTER (WHERE x.floor_count IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.floor_count IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'floor_count' AS col_a, 'avg_cloud_coverage_6h' AS col_b, covar_samp(x.floor_count, x.avg_cloud_coverage_6h) FILTER (WHERE x.floor_count IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS c, var_samp(x.floor_count) FILTER (WHERE x.floor_count IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS va, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.floor_count IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'floor_count' AS col_a, 'avg_dew_temperature_6h' AS col_b, covar_samp(x.floor_count, x.avg_dew_temperature_6h) FILTER (WHERE x.floor_count IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS c, var_samp(x.floor_count) FILTER (WHERE x.floor_count IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.floor_count IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'floor_count' AS col_a, 'avg_sea_level_pressure_6h' AS col_b, covar_samp(x.floor_count, x.avg_sea_level_pressure_6h) FILTER (WHERE x.floor_count IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS c, var_samp(x.floor_count) FILTER (WHERE x.floor_count IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS va, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.floor_count IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'floor_count' AS col_a, 'avg_wind_direction_6h' AS col_b, covar_samp(x.floor_count, x.avg_wind_direction_6h) FILTER (WHERE x.floor_count IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS c, var_samp(x.floor_count) FILTER (WHERE x.floor_count IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS va, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.floor_count IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'floor_count' AS col_a, 'avg_wind_speed_6h' AS col_b, covar_samp(x.floor_count, x.avg_wind_speed_6h) FILTER (WHERE x.floor_count IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS c, var_samp(x.floor_count) FILTER (WHERE x.floor_count IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS va, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.floor_count IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'floor_count' AS col_a, 'season_peak' AS col_b, covar_samp(x.floor_count, x.season_peak) FILTER (WHERE x.floor_count IS NOT NULL AND x.season_peak IS NOT NULL) AS c, var_samp(x.floor_count) FILTER (WHERE x.floor_count IS NOT NULL AND x.season_peak IS NOT NULL) AS va, var_samp(x.season_peak) FILTER (WHERE x.floor_count IS NOT NULL AND x.season_peak IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'floor_count' AS col_a, 'energy_6h' AS col_b, covar_samp(x.floor_count, x.energy_6h) FILTER (WHERE x.floor_count IS NOT NULL AND x.energy_6h IS NOT NULL) AS c, var_samp(x.floor_count) FILTER (WHERE x.floor_count IS NOT NULL AND x.energy_6h IS NOT NULL) AS va, var_samp(x.energy_6h) FILTER (WHERE x.floor_count IS NOT NULL AND x.energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'floor_count' AS col_a, 'log_energy_6h' AS col_b, covar_samp(x.floor_count, x.log_energy_6h) FILTER (WHERE x.floor_count IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS c, var_samp(x.floor_count) FILTER (WHERE x.floor_count IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS va, var_samp(x.log_energy_6h) FILTER (WHERE x.floor_count IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'year_built' AS col_a, 'square_feet' AS col_b, covar_samp(x.year_built, x.square_feet) FILTER (WHERE x.year_built IS NOT NULL AND x.square_feet IS NOT NULL) AS c, var_samp(x.year_built) FILTER (WHERE x.year_built IS NOT NULL AND x.square_feet IS NOT NULL) AS va, var_samp(x.square_feet) FILTER (WHERE x.year_built IS NOT NULL AND x.square_feet IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'year_built' AS col_a, 'floor_count' AS col_b, covar_samp(x.year_built, x.floor_count) FILTER (WHERE x.year_built IS NOT NULL AND x.floor_count IS NOT NULL) AS c, var_samp(x.year_built) FILTER (WHERE x.year_built IS NOT NULL AND x.floor_count IS NOT NULL) AS va, var_samp(x.floor_count) FILTER (WHERE x.year_built IS NOT NULL AND x.floor_count IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'year_built' AS col_a, 'year_built' AS col_b, covar_samp(x.year_built, x.year_built) FILTER (WHERE x.year_built IS NOT NULL AND x.year_built IS NOT NULL) AS c, var_samp(x.year_built) FILTER (WHERE x.year_built IS NOT NULL AND x.year_built IS NOT NULL) AS va, var_samp(x.year_built) FILTER (WHERE x.year_built IS NOT NULL AND x.year_built IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'year_built' AS col_a, 'latent_y' AS col_b, covar_samp(x.year_built, x.latent_y) FILTER (WHERE x.year_built IS NOT NULL AND x.latent_y IS NOT NULL) AS c, var_samp(x.year_built) FILTER (WHERE x.year_built IS NOT NULL AND x.latent_y IS NOT NULL) AS va, var_samp(x.latent_y) FILTER (WHERE x.year_built IS NOT NULL AND x.latent_y IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'year_built' AS col_a, 'latent_s' AS col_b, covar_samp(x.year_built, x.latent_s) FILTER (WHERE x.year_built IS NOT NULL AND x.latent_s IS NOT NULL) AS c, var_samp(x.year_built) FILTER (WHERE x.year_built IS NOT NULL AND x.latent_s IS NOT NULL) AS va, var_samp(x.latent_s) FILTER (WHERE x.year_built IS NOT NULL AND x.latent_s IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'year_built' AS col_a, 'latent_r' AS col_b, covar_samp(x.year_built, x.latent_r) FILTER (WHERE x.year_built IS NOT NULL AND x.latent_r IS NOT NULL) AS c, var_samp(x.year_built) FILTER (WHERE x.year_built IS NOT NULL AND x.latent_r IS NOT NULL) AS va, var_samp(x.latent_r) FILTER (WHERE x.year_built IS NOT NULL AND x.latent_r IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'year_built' AS col_a, 'avg_air_temperature_6h' AS col_b, covar_samp(x.year_built, x.avg_air_temperature_6h) FILTER (WHERE x.year_built IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS c, var_samp(x.year_built) FILTER (WHERE x.year_built IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.year_built IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'year_built' AS col_a, 'avg_cloud_coverage_6h' AS col_b, covar_samp(x.year_built, x.avg_cloud_coverage_6h) FILTER (WHERE x.year_built IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS c, var_samp(x.year_built) FILTER (WHERE x.year_built IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS va, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.year_built IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'year_built' AS col_a, 'avg_dew_temperature_6h' AS col_b, covar_samp(x.year_built, x.avg_dew_temperature_6h) FILTER (WHERE x.year_built IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS c, var_samp(x.year_built) FILTER (WHERE x.year_built IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.year_built IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'year_built' AS col_a, 'avg_sea_level_pressure_6h' AS col_b, covar_samp(x.year_built, x.avg_sea_level_pressure_6h) FILTER (WHERE x.year_built IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS c, var_samp(x.year_built) FILTER (WHERE x.year_built IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS va, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.year_built IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'year_built' AS col_a, 'avg_wind_direction_6h' AS col_b, covar_samp(x.year_built, x.avg_wind_direction_6h) FILTER (WHERE x.year_built IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS c, var_samp(x.year_built) FILTER (WHERE x.year_built IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS va, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.year_built IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'year_built' AS col_a, 'avg_wind_speed_6h' AS col_b, covar_samp(x.year_built, x.avg_wind_speed_6h) FILTER (WHERE x.year_built IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS c, var_samp(x.year_built) FILTER (WHERE x.year_built IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS va, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.year_built IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'year_built' AS col_a, 'season_peak' AS col_b, covar_samp(x.year_built, x.season_peak) FILTER (WHERE x.year_built IS NOT NULL AND x.season_peak IS NOT NULL) AS c, var_samp(x.year_built) FILTER (WHERE x.year_built IS NOT NULL AND x.season_peak IS NOT NULL) AS va, var_samp(x.season_peak) FILTER (WHERE x.year_built IS NOT NULL AND x.season_peak IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'year_built' AS col_a, 'energy_6h' AS col_b, covar_samp(x.year_built, x.energy_6h) FILTER (WHERE x.year_built IS NOT NULL AND x.energy_6h IS NOT NULL) AS c, var_samp(x.year_built) FILTER (WHERE x.year_built IS NOT NULL AND x.energy_6h IS NOT NULL) AS va, var_samp(x.energy_6h) FILTER (WHERE x.year_built IS NOT NULL AND x.energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'year_built' AS col_a, 'log_energy_6h' AS col_b, covar_samp(x.year_built, x.log_energy_6h) FILTER (WHERE x.year_built IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS c, var_samp(x.year_built) FILTER (WHERE x.year_built IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS va, var_samp(x.log_energy_6h) FILTER (WHERE x.year_built IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_y' AS col_a, 'square_feet' AS col_b, covar_samp(x.latent_y, x.square_feet) FILTER (WHERE x.latent_y IS NOT NULL AND x.square_feet IS NOT NULL) AS c, var_samp(x.latent_y) FILTER (WHERE x.latent_y IS NOT NULL AND x.square_feet IS NOT NULL) AS va, var_samp(x.square_feet) FILTER (WHERE x.latent_y IS NOT NULL AND x.square_feet IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_y' AS col_a, 'floor_count' AS col_b, covar_samp(x.latent_y, x.floor_count) FILTER (WHERE x.latent_y IS NOT NULL AND x.floor_count IS NOT NULL) AS c, var_samp(x.latent_y) FILTER (WHERE x.latent_y IS NOT NULL AND x.floor_count IS NOT NULL) AS va, var_samp(x.floor_count) FILTER (WHERE x.latent_y IS NOT NULL AND x.floor_count IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_y' AS col_a, 'year_built' AS col_b, covar_samp(x.latent_y, x.year_built) FILTER (WHERE x.latent_y IS NOT NULL AND x.year_built IS NOT NULL) AS c, var_samp(x.latent_y) FILTER (WHERE x.latent_y IS NOT NULL AND x.year_built IS NOT NULL) AS va, var_samp(x.year_built) FILTER (WHERE x.latent_y IS NOT NULL AND x.year_built IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_y' AS col_a, 'latent_y' AS col_b, covar_samp(x.latent_y, x.latent_y) FILTER (WHERE x.latent_y IS NOT NULL AND x.latent_y IS NOT NULL) AS c, var_samp(x.latent_y) FILTER (WHERE x.latent_y IS NOT NULL AND x.latent_y IS NOT NULL) AS va, var_samp(x.latent_y) FILTER (WHERE x.latent_y IS NOT NULL AND x.latent_y IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_y' AS col_a, 'latent_s' AS col_b, covar_samp(x.latent_y, x.latent_s) FILTER (WHERE x.latent_y IS NOT NULL AND x.latent_s IS NOT NULL) AS c, var_samp(x.latent_y) FILTER (WHERE x.latent_y IS NOT NULL AND x.latent_s IS NOT NULL) AS va, var_samp(x.latent_s) FILTER (WHERE x.latent_y IS NOT NULL AND x.latent_s IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_y' AS col_a, 'latent_r' AS col_b, covar_samp(x.latent_y, x.latent_r) FILTER (WHERE x.latent_y IS NOT NULL AND x.latent_r IS NOT NULL) AS c, var_samp(x.latent_y) FILTER (WHERE x.latent_y IS NOT NULL AND x.latent_r IS NOT NULL) AS va, var_samp(x.latent_r) FILTER (WHERE x.latent_y IS NOT NULL AND x.latent_r IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_y' AS col_a, 'avg_air_temperature_6h' AS col_b, covar_samp(x.latent_y, x.avg_air_temperature_6h) FILTER (WHERE x.latent_y IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS c, var_samp(x.latent_y) FILTER (WHERE x.latent_y IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.latent_y IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_y' AS col_a, 'avg_cloud_coverage_6h' AS col_b, covar_samp(x.latent_y, x.avg_cloud_coverage_6h) FILTER (WHERE x.latent_y IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS c, var_samp(x.latent_y) FILTER (WHERE x.latent_y IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS va, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.latent_y IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_y' AS col_a, 'avg_dew_temperature_6h' AS col_b, covar_samp(x.latent_y, x.avg_dew_temperature_6h) FILTER (WHERE x.latent_y IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS c, var_samp(x.latent_y) FILTER (WHERE x.latent_y IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.latent_y IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_y' AS col_a, 'avg_sea_level_pressure_6h' AS col_b, covar_samp(x.latent_y, x.avg_sea_level_pressure_6h) FILTER (WHERE x.latent_y IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS c, var_samp(x.latent_y) FILTER (WHERE x.latent_y IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS va, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.latent_y IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_y' AS col_a, 'avg_wind_direction_6h' AS col_b, covar_samp(x.latent_y, x.avg_wind_direction_6h) FILTER (WHERE x.latent_y IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS c, var_samp(x.latent_y) FILTER (WHERE x.latent_y IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS va, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.latent_y IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_y' AS col_a, 'avg_wind_speed_6h' AS col_b, covar_samp(x.latent_y, x.avg_wind_speed_6h) FILTER (WHERE x.latent_y IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS c, var_samp(x.latent_y) FILTER (WHERE x.latent_y IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS va, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.latent_y IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_y' AS col_a, 'season_peak' AS col_b, covar_samp(x.latent_y, x.season_peak) FILTER (WHERE x.latent_y IS NOT NULL AND x.season_peak IS NOT NULL) AS c, var_samp(x.latent_y) FILTER (WHERE x.latent_y IS NOT NULL AND x.season_peak IS NOT NULL) AS va, var_samp(x.season_peak) FILTER (WHERE x.latent_y IS NOT NULL AND x.season_peak IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_y' AS col_a, 'energy_6h' AS col_b, covar_samp(x.latent_y, x.energy_6h) FILTER (WHERE x.latent_y IS NOT NULL AND x.energy_6h IS NOT NULL) AS c, var_samp(x.latent_y) FILTER (WHERE x.latent_y IS NOT NULL AND x.energy_6h IS NOT NULL) AS va, var_samp(x.energy_6h) FILTER (WHERE x.latent_y IS NOT NULL AND x.energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_y' AS col_a, 'log_energy_6h' AS col_b, covar_samp(x.latent_y, x.log_energy_6h) FILTER (WHERE x.latent_y IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS c, var_samp(x.latent_y) FILTER (WHERE x.latent_y IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS va, var_samp(x.log_energy_6h) FILTER (WHERE x.latent_y IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_s' AS col_a, 'square_feet' AS col_b, covar_samp(x.latent_s, x.square_feet) FILTER (WHERE x.latent_s IS NOT NULL AND x.square_feet IS NOT NULL) AS c, var_samp(x.latent_s) FILTER (WHERE x.latent_s IS NOT NULL AND x.square_feet IS NOT NULL) AS va, var_samp(x.square_feet) FILTER (WHERE x.latent_s IS NOT NULL AND x.square_feet IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_s' AS col_a, 'floor_count' AS col_b, covar_samp(x.latent_s, x.floor_count) FILTER (WHERE x.latent_s IS NOT NULL AND x.floor_count IS NOT NULL) AS c, var_samp(x.latent_s) FILTER (WHERE x.latent_s IS NOT NULL AND x.floor_count IS NOT NULL) AS va, var_samp(x.floor_count) FILTER (WHERE x.latent_s IS NOT NULL AND x.floor_count IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_s' AS col_a, 'year_built' AS col_b, covar_samp(x.latent_s, x.year_built) FILTER (WHERE x.latent_s IS NOT NULL AND x.year_built IS NOT NULL) AS c, var_samp(x.latent_s) FILTER (WHERE x.latent_s IS NOT NULL AND x.year_built IS NOT NULL) AS va, var_samp(x.year_built) FILTER (WHERE x.latent_s IS NOT NULL AND x.year_built IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_s' AS col_a, 'latent_y' AS col_b, covar_samp(x.latent_s, x.latent_y) FILTER (WHERE x.latent_s IS NOT NULL AND x.latent_y IS NOT NULL) AS c, var_samp(x.latent_s) FILTER (WHERE x.latent_s IS NOT NULL AND x.latent_y IS NOT NULL) AS va, var_samp(x.latent_y) FILTER (WHERE x.latent_s IS NOT NULL AND x.latent_y IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_s' AS col_a, 'latent_s' AS col_b, covar_samp(x.latent_s, x.latent_s) FILTER (WHERE x.latent_s IS NOT NULL AND x.latent_s IS NOT NULL) AS c, var_samp(x.latent_s) FILTER (WHERE x.latent_s IS NOT NULL AND x.latent_s IS NOT NULL) AS va, var_samp(x.latent_s) FILTER (WHERE x.latent_s IS NOT NULL AND x.latent_s IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_s' AS col_a, 'latent_r' AS col_b, covar_samp(x.latent_s, x.latent_r) FILTER (WHERE x.latent_s IS NOT NULL AND x.latent_r IS NOT NULL) AS c, var_samp(x.latent_s) FILTER (WHERE x.latent_s IS NOT NULL AND x.latent_r IS NOT NULL) AS va, var_samp(x.latent_r) FILTER (WHERE x.latent_s IS NOT NULL AND x.latent_r IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_s' AS col_a, 'avg_air_temperature_6h' AS col_b, covar_samp(x.latent_s, x.avg_air_temperature_6h) FILTER (WHERE x.latent_s IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS c, var_samp(x.latent_s) FILTER (WHERE x.latent_s IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.latent_s IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_s' AS col_a, 'avg_cloud_coverage_6h' AS col_b, covar_samp(x.latent_s, x.avg_cloud_coverage_6h) FILTER (WHERE x.latent_s IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS c, var_samp(x.latent_s) FILTER (WHERE x.latent_s IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS va, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.latent_s IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_s' AS col_a, 'avg_dew_temperature_6h' AS col_b, covar_samp(x.latent_s, x.avg_dew_temperature_6h) FILTER (WHERE x.latent_s IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS c, var_samp(x.latent_s) FILTER (WHERE x.latent_s IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.latent_s IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_s' AS col_a, 'avg_sea_level_pressure_6h' AS col_b, covar_samp(x.latent_s, x.avg_sea_level_pressure_6h) FILTER (WHERE x.latent_s IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS c, var_samp(x.latent_s) FILTER (WHERE x.latent_s IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS va, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.latent_s IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_s' AS col_a, 'avg_wind_direction_6h' AS col_b, covar_samp(x.latent_s, x.avg_wind_direction_6h) FILTER (WHERE x.latent_s IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS c, var_samp(x.latent_s) FILTER (WHERE x.latent_s IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS va, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.latent_s IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_s' AS col_a, 'avg_wind_speed_6h' AS col_b, covar_samp(x.latent_s, x.avg_wind_speed_6h) FILTER (WHERE x.latent_s IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS c, var_samp(x.latent_s) FILTER (WHERE x.latent_s IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS va, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.latent_s IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_s' AS col_a, 'season_peak' AS col_b, covar_samp(x.latent_s, x.season_peak) FILTER (WHERE x.latent_s IS NOT NULL AND x.season_peak IS NOT NULL) AS c, var_samp(x.latent_s) FILTER (WHERE x.latent_s IS NOT NULL AND x.season_peak IS NOT NULL) AS va, var_samp(x.season_peak) FILTER (WHERE x.latent_s IS NOT NULL AND x.season_peak IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_s' AS col_a, 'energy_6h' AS col_b, covar_samp(x.latent_s, x.energy_6h) FILTER (WHERE x.latent_s IS NOT NULL AND x.energy_6h IS NOT NULL) AS c, var_samp(x.latent_s) FILTER (WHERE x.latent_s IS NOT NULL AND x.energy_6h IS NOT NULL) AS va, var_samp(x.energy_6h) FILTER (WHERE x.latent_s IS NOT NULL AND x.energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_s' AS col_a, 'log_energy_6h' AS col_b, covar_samp(x.latent_s, x.log_energy_6h) FILTER (WHERE x.latent_s IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS c, var_samp(x.latent_s) FILTER (WHERE x.latent_s IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS va, var_samp(x.log_energy_6h) FILTER (WHERE x.latent_s IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_r' AS col_a, 'square_feet' AS col_b, covar_samp(x.latent_r, x.square_feet) FILTER (WHERE x.latent_r IS NOT NULL AND x.square_feet IS NOT NULL) AS c, var_samp(x.latent_r) FILTER (WHERE x.latent_r IS NOT NULL AND x.square_feet IS NOT NULL) AS va, var_samp(x.square_feet) FILTER (WHERE x.latent_r IS NOT NULL AND x.square_feet IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_r' AS col_a, 'floor_count' AS col_b, covar_samp(x.latent_r, x.floor_count) FILTER (WHERE x.latent_r IS NOT NULL AND x.floor_count IS NOT NULL) AS c, var_samp(x.latent_r) FILTER (WHERE x.latent_r IS NOT NULL AND x.floor_count IS NOT NULL) AS va, var_samp(x.floor_count) FILTER (WHERE x.latent_r IS NOT NULL AND x.floor_count IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_r' AS col_a, 'year_built' AS col_b, covar_samp(x.latent_r, x.year_built) FILTER (WHERE x.latent_r IS NOT NULL AND x.year_built IS NOT NULL) AS c, var_samp(x.latent_r) FILTER (WHERE x.latent_r IS NOT NULL AND x.year_built IS NOT NULL) AS va, var_samp(x.year_built) FILTER (WHERE x.latent_r IS NOT NULL AND x.year_built IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_r' AS col_a, 'latent_y' AS col_b, covar_samp(x.latent_r, x.latent_y) FILTER (WHERE x.latent_r IS NOT NULL AND x.latent_y IS NOT NULL) AS c, var_samp(x.latent_r) FILTER (WHERE x.latent_r IS NOT NULL AND x.latent_y IS NOT NULL) AS va, var_samp(x.latent_y) FILTER (WHERE x.latent_r IS NOT NULL AND x.latent_y IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_r' AS col_a, 'latent_s' AS col_b, covar_samp(x.latent_r, x.latent_s) FILTER (WHERE x.latent_r IS NOT NULL AND x.latent_s IS NOT NULL) AS c, var_samp(x.latent_r) FILTER (WHERE x.latent_r IS NOT NULL AND x.latent_s IS NOT NULL) AS va, var_samp(x.latent_s) FILTER (WHERE x.latent_r IS NOT NULL AND x.latent_s IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_r' AS col_a, 'latent_r' AS col_b, covar_samp(x.latent_r, x.latent_r) FILTER (WHERE x.latent_r IS NOT NULL AND x.latent_r IS NOT NULL) AS c, var_samp(x.latent_r) FILTER (WHERE x.latent_r IS NOT NULL AND x.latent_r IS NOT NULL) AS va, var_samp(x.latent_r) FILTER (WHERE x.latent_r IS NOT NULL AND x.latent_r IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_r' AS col_a, 'avg_air_temperature_6h' AS col_b, covar_samp(x.latent_r, x.avg_air_temperature_6h) FILTER (WHERE x.latent_r IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS c, var_samp(x.latent_r) FILTER (WHERE x.latent_r IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.latent_r IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_r' AS col_a, 'avg_cloud_coverage_6h' AS col_b, covar_samp(x.latent_r, x.avg_cloud_coverage_6h) FILTER (WHERE x.latent_r IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS c, var_samp(x.latent_r) FILTER (WHERE x.latent_r IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS va, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.latent_r IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_r' AS col_a, 'avg_dew_temperature_6h' AS col_b, covar_samp(x.latent_r, x.avg_dew_temperature_6h) FILTER (WHERE x.latent_r IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS c, var_samp(x.latent_r) FILTER (WHERE x.latent_r IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.latent_r IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_r' AS col_a, 'avg_sea_level_pressure_6h' AS col_b, covar_samp(x.latent_r, x.avg_sea_level_pressure_6h) FILTER (WHERE x.latent_r IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS c, var_samp(x.latent_r) FILTER (WHERE x.latent_r IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS va, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.latent_r IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_r' AS col_a, 'avg_wind_direction_6h' AS col_b, covar_samp(x.latent_r, x.avg_wind_direction_6h) FILTER (WHERE x.latent_r IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS c, var_samp(x.latent_r) FILTER (WHERE x.latent_r IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS va, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.latent_r IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_r' AS col_a, 'avg_wind_speed_6h' AS col_b, covar_samp(x.latent_r, x.avg_wind_speed_6h) FILTER (WHERE x.latent_r IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS c, var_samp(x.latent_r) FILTER (WHERE x.latent_r IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS va, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.latent_r IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_r' AS col_a, 'season_peak' AS col_b, covar_samp(x.latent_r, x.season_peak) FILTER (WHERE x.latent_r IS NOT NULL AND x.season_peak IS NOT NULL) AS c, var_samp(x.latent_r) FILTER (WHERE x.latent_r IS NOT NULL AND x.season_peak IS NOT NULL) AS va, var_samp(x.season_peak) FILTER (WHERE x.latent_r IS NOT NULL AND x.season_peak IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_r' AS col_a, 'energy_6h' AS col_b, covar_samp(x.latent_r, x.energy_6h) FILTER (WHERE x.latent_r IS NOT NULL AND x.energy_6h IS NOT NULL) AS c, var_samp(x.latent_r) FILTER (WHERE x.latent_r IS NOT NULL AND x.energy_6h IS NOT NULL) AS va, var_samp(x.energy_6h) FILTER (WHERE x.latent_r IS NOT NULL AND x.energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'latent_r' AS col_a, 'log_energy_6h' AS col_b, covar_samp(x.latent_r, x.log_energy_6h) FILTER (WHERE x.latent_r IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS c, var_samp(x.latent_r) FILTER (WHERE x.latent_r IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS va, var_samp(x.log_energy_6h) FILTER (WHERE x.latent_r IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_air_temperature_6h' AS col_a, 'square_feet' AS col_b, covar_samp(x.avg_air_temperature_6h, x.square_feet) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS c, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS va, var_samp(x.square_feet) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_air_temperature_6h' AS col_a, 'floor_count' AS col_b, covar_samp(x.avg_air_temperature_6h, x.floor_count) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS c, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS va, var_samp(x.floor_count) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_air_temperature_6h' AS col_a, 'year_built' AS col_b, covar_samp(x.avg_air_temperature_6h, x.year_built) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.year_built IS NOT NULL) AS c, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.year_built IS NOT NULL) AS va, var_samp(x.year_built) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.year_built IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_air_temperature_6h' AS col_a, 'latent_y' AS col_b, covar_samp(x.avg_air_temperature_6h, x.latent_y) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS c, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS va, var_samp(x.latent_y) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_air_temperature_6h' AS col_a, 'latent_s' AS col_b, covar_samp(x.avg_air_temperature_6h, x.latent_s) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS c, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS va, var_samp(x.latent_s) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_air_temperature_6h' AS col_a, 'latent_r' AS col_b, covar_samp(x.avg_air_temperature_6h, x.latent_r) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS c, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS va, var_samp(x.latent_r) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_air_temperature_6h' AS col_a, 'avg_air_temperature_6h' AS col_b, covar_samp(x.avg_air_temperature_6h, x.avg_air_temperature_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS c, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_air_temperature_6h' AS col_a, 'avg_cloud_coverage_6h' AS col_b, covar_samp(x.avg_air_temperature_6h, x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS c, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS va, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_air_temperature_6h' AS col_a, 'avg_dew_temperature_6h' AS col_b, covar_samp(x.avg_air_temperature_6h, x.avg_dew_temperature_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS c, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_air_temperature_6h' AS col_a, 'avg_sea_level_pressure_6h' AS col_b, covar_samp(x.avg_air_temperature_6h, x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS c, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS va, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_air_temperature_6h' AS col_a, 'avg_wind_direction_6h' AS col_b, covar_samp(x.avg_air_temperature_6h, x.avg_wind_direction_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS c, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS va, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_air_temperature_6h' AS col_a, 'avg_wind_speed_6h' AS col_b, covar_samp(x.avg_air_temperature_6h, x.avg_wind_speed_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS c, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS va, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_air_temperature_6h' AS col_a, 'season_peak' AS col_b, covar_samp(x.avg_air_temperature_6h, x.season_peak) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS c, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS va, var_samp(x.season_peak) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_air_temperature_6h' AS col_a, 'energy_6h' AS col_b, covar_samp(x.avg_air_temperature_6h, x.energy_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS c, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS va, var_samp(x.energy_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_air_temperature_6h' AS col_a, 'log_energy_6h' AS col_b, covar_samp(x.avg_air_temperature_6h, x.log_energy_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS c, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS va, var_samp(x.log_energy_6h) FILTER (WHERE x.avg_air_temperature_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_cloud_coverage_6h' AS col_a, 'square_feet' AS col_b, covar_samp(x.avg_cloud_coverage_6h, x.square_feet) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS c, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS va, var_samp(x.square_feet) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_cloud_coverage_6h' AS col_a, 'floor_count' AS col_b, covar_samp(x.avg_cloud_coverage_6h, x.floor_count) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS c, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS va, var_samp(x.floor_count) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_cloud_coverage_6h' AS col_a, 'year_built' AS col_b, covar_samp(x.avg_cloud_coverage_6h, x.year_built) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.year_built IS NOT NULL) AS c, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.year_built IS NOT NULL) AS va, var_samp(x.year_built) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.year_built IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_cloud_coverage_6h' AS col_a, 'latent_y' AS col_b, covar_samp(x.avg_cloud_coverage_6h, x.latent_y) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS c, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS va, var_samp(x.latent_y) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_cloud_coverage_6h' AS col_a, 'latent_s' AS col_b, covar_samp(x.avg_cloud_coverage_6h, x.latent_s) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS c, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS va, var_samp(x.latent_s) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_cloud_coverage_6h' AS col_a, 'latent_r' AS col_b, covar_samp(x.avg_cloud_coverage_6h, x.latent_r) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS c, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS va, var_samp(x.latent_r) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_cloud_coverage_6h' AS col_a, 'avg_air_temperature_6h' AS col_b, covar_samp(x.avg_cloud_coverage_6h, x.avg_air_temperature_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS c, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_cloud_coverage_6h' AS col_a, 'avg_cloud_coverage_6h' AS col_b, covar_samp(x.avg_cloud_coverage_6h, x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS c, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS va, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_cloud_coverage_6h' AS col_a, 'avg_dew_temperature_6h' AS col_b, covar_samp(x.avg_cloud_coverage_6h, x.avg_dew_temperature_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS c, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_cloud_coverage_6h' AS col_a, 'avg_sea_level_pressure_6h' AS col_b, covar_samp(x.avg_cloud_coverage_6h, x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS c, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS va, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_cloud_coverage_6h' AS col_a, 'avg_wind_direction_6h' AS col_b, covar_samp(x.avg_cloud_coverage_6h, x.avg_wind_direction_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS c, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS va, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_cloud_coverage_6h' AS col_a, 'avg_wind_speed_6h' AS col_b, covar_samp(x.avg_cloud_coverage_6h, x.avg_wind_speed_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS c, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS va, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_cloud_coverage_6h' AS col_a, 'season_peak' AS col_b, covar_samp(x.avg_cloud_coverage_6h, x.season_peak) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS c, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS va, var_samp(x.season_peak) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_cloud_coverage_6h' AS col_a, 'energy_6h' AS col_b, covar_samp(x.avg_cloud_coverage_6h, x.energy_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS c, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS va, var_samp(x.energy_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_cloud_coverage_6h' AS col_a, 'log_energy_6h' AS col_b, covar_samp(x.avg_cloud_coverage_6h, x.log_energy_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS c, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS va, var_samp(x.log_energy_6h) FILTER (WHERE x.avg_cloud_coverage_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_dew_temperature_6h' AS col_a, 'square_feet' AS col_b, covar_samp(x.avg_dew_temperature_6h, x.square_feet) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS c, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS va, var_samp(x.square_feet) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_dew_temperature_6h' AS col_a, 'floor_count' AS col_b, covar_samp(x.avg_dew_temperature_6h, x.floor_count) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS c, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS va, var_samp(x.floor_count) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_dew_temperature_6h' AS col_a, 'year_built' AS col_b, covar_samp(x.avg_dew_temperature_6h, x.year_built) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.year_built IS NOT NULL) AS c, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.year_built IS NOT NULL) AS va, var_samp(x.year_built) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.year_built IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_dew_temperature_6h' AS col_a, 'latent_y' AS col_b, covar_samp(x.avg_dew_temperature_6h, x.latent_y) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS c, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS va, var_samp(x.latent_y) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_dew_temperature_6h' AS col_a, 'latent_s' AS col_b, covar_samp(x.avg_dew_temperature_6h, x.latent_s) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS c, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS va, var_samp(x.latent_s) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_dew_temperature_6h' AS col_a, 'latent_r' AS col_b, covar_samp(x.avg_dew_temperature_6h, x.latent_r) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS c, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS va, var_samp(x.latent_r) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_dew_temperature_6h' AS col_a, 'avg_air_temperature_6h' AS col_b, covar_samp(x.avg_dew_temperature_6h, x.avg_air_temperature_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS c, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_dew_temperature_6h' AS col_a, 'avg_cloud_coverage_6h' AS col_b, covar_samp(x.avg_dew_temperature_6h, x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS c, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS va, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_dew_temperature_6h' AS col_a, 'avg_dew_temperature_6h' AS col_b, covar_samp(x.avg_dew_temperature_6h, x.avg_dew_temperature_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS c, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_dew_temperature_6h' AS col_a, 'avg_sea_level_pressure_6h' AS col_b, covar_samp(x.avg_dew_temperature_6h, x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS c, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS va, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_dew_temperature_6h' AS col_a, 'avg_wind_direction_6h' AS col_b, covar_samp(x.avg_dew_temperature_6h, x.avg_wind_direction_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS c, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS va, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_dew_temperature_6h' AS col_a, 'avg_wind_speed_6h' AS col_b, covar_samp(x.avg_dew_temperature_6h, x.avg_wind_speed_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS c, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS va, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_dew_temperature_6h' AS col_a, 'season_peak' AS col_b, covar_samp(x.avg_dew_temperature_6h, x.season_peak) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS c, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS va, var_samp(x.season_peak) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_dew_temperature_6h' AS col_a, 'energy_6h' AS col_b, covar_samp(x.avg_dew_temperature_6h, x.energy_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS c, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS va, var_samp(x.energy_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_dew_temperature_6h' AS col_a, 'log_energy_6h' AS col_b, covar_samp(x.avg_dew_temperature_6h, x.log_energy_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS c, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS va, var_samp(x.log_energy_6h) FILTER (WHERE x.avg_dew_temperature_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_sea_level_pressure_6h' AS col_a, 'square_feet' AS col_b, covar_samp(x.avg_sea_level_pressure_6h, x.square_feet) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS c, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS va, var_samp(x.square_feet) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_sea_level_pressure_6h' AS col_a, 'floor_count' AS col_b, covar_samp(x.avg_sea_level_pressure_6h, x.floor_count) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS c, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS va, var_samp(x.floor_count) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_sea_level_pressure_6h' AS col_a, 'year_built' AS col_b, covar_samp(x.avg_sea_level_pressure_6h, x.year_built) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.year_built IS NOT NULL) AS c, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.year_built IS NOT NULL) AS va, var_samp(x.year_built) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.year_built IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_sea_level_pressure_6h' AS col_a, 'latent_y' AS col_b, covar_samp(x.avg_sea_level_pressure_6h, x.latent_y) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS c, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS va, var_samp(x.latent_y) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_sea_level_pressure_6h' AS col_a, 'latent_s' AS col_b, covar_samp(x.avg_sea_level_pressure_6h, x.latent_s) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS c, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS va, var_samp(x.latent_s) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_sea_level_pressure_6h' AS col_a, 'latent_r' AS col_b, covar_samp(x.avg_sea_level_pressure_6h, x.latent_r) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS c, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS va, var_samp(x.latent_r) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_sea_level_pressure_6h' AS col_a, 'avg_air_temperature_6h' AS col_b, covar_samp(x.avg_sea_level_pressure_6h, x.avg_air_temperature_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS c, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_sea_level_pressure_6h' AS col_a, 'avg_cloud_coverage_6h' AS col_b, covar_samp(x.avg_sea_level_pressure_6h, x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS c, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS va, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_sea_level_pressure_6h' AS col_a, 'avg_dew_temperature_6h' AS col_b, covar_samp(x.avg_sea_level_pressure_6h, x.avg_dew_temperature_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS c, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_sea_level_pressure_6h' AS col_a, 'avg_sea_level_pressure_6h' AS col_b, covar_samp(x.avg_sea_level_pressure_6h, x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS c, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS va, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_sea_level_pressure_6h' AS col_a, 'avg_wind_direction_6h' AS col_b, covar_samp(x.avg_sea_level_pressure_6h, x.avg_wind_direction_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS c, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS va, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_sea_level_pressure_6h' AS col_a, 'avg_wind_speed_6h' AS col_b, covar_samp(x.avg_sea_level_pressure_6h, x.avg_wind_speed_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS c, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS va, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_sea_level_pressure_6h' AS col_a, 'season_peak' AS col_b, covar_samp(x.avg_sea_level_pressure_6h, x.season_peak) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS c, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS va, var_samp(x.season_peak) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_sea_level_pressure_6h' AS col_a, 'energy_6h' AS col_b, covar_samp(x.avg_sea_level_pressure_6h, x.energy_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS c, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS va, var_samp(x.energy_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_sea_level_pressure_6h' AS col_a, 'log_energy_6h' AS col_b, covar_samp(x.avg_sea_level_pressure_6h, x.log_energy_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS c, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS va, var_samp(x.log_energy_6h) FILTER (WHERE x.avg_sea_level_pressure_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_direction_6h' AS col_a, 'square_feet' AS col_b, covar_samp(x.avg_wind_direction_6h, x.square_feet) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS c, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS va, var_samp(x.square_feet) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_direction_6h' AS col_a, 'floor_count' AS col_b, covar_samp(x.avg_wind_direction_6h, x.floor_count) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS c, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS va, var_samp(x.floor_count) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_direction_6h' AS col_a, 'year_built' AS col_b, covar_samp(x.avg_wind_direction_6h, x.year_built) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.year_built IS NOT NULL) AS c, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.year_built IS NOT NULL) AS va, var_samp(x.year_built) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.year_built IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_direction_6h' AS col_a, 'latent_y' AS col_b, covar_samp(x.avg_wind_direction_6h, x.latent_y) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS c, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS va, var_samp(x.latent_y) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_direction_6h' AS col_a, 'latent_s' AS col_b, covar_samp(x.avg_wind_direction_6h, x.latent_s) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS c, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS va, var_samp(x.latent_s) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_direction_6h' AS col_a, 'latent_r' AS col_b, covar_samp(x.avg_wind_direction_6h, x.latent_r) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS c, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS va, var_samp(x.latent_r) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_direction_6h' AS col_a, 'avg_air_temperature_6h' AS col_b, covar_samp(x.avg_wind_direction_6h, x.avg_air_temperature_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS c, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_direction_6h' AS col_a, 'avg_cloud_coverage_6h' AS col_b, covar_samp(x.avg_wind_direction_6h, x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS c, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS va, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_direction_6h' AS col_a, 'avg_dew_temperature_6h' AS col_b, covar_samp(x.avg_wind_direction_6h, x.avg_dew_temperature_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS c, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_direction_6h' AS col_a, 'avg_sea_level_pressure_6h' AS col_b, covar_samp(x.avg_wind_direction_6h, x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS c, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS va, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_direction_6h' AS col_a, 'avg_wind_direction_6h' AS col_b, covar_samp(x.avg_wind_direction_6h, x.avg_wind_direction_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS c, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS va, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_direction_6h' AS col_a, 'avg_wind_speed_6h' AS col_b, covar_samp(x.avg_wind_direction_6h, x.avg_wind_speed_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS c, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS va, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_direction_6h' AS col_a, 'season_peak' AS col_b, covar_samp(x.avg_wind_direction_6h, x.season_peak) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS c, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS va, var_samp(x.season_peak) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_direction_6h' AS col_a, 'energy_6h' AS col_b, covar_samp(x.avg_wind_direction_6h, x.energy_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS c, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS va, var_samp(x.energy_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_direction_6h' AS col_a, 'log_energy_6h' AS col_b, covar_samp(x.avg_wind_direction_6h, x.log_energy_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS c, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS va, var_samp(x.log_energy_6h) FILTER (WHERE x.avg_wind_direction_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_speed_6h' AS col_a, 'square_feet' AS col_b, covar_samp(x.avg_wind_speed_6h, x.square_feet) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS c, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS va, var_samp(x.square_feet) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_speed_6h' AS col_a, 'floor_count' AS col_b, covar_samp(x.avg_wind_speed_6h, x.floor_count) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS c, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS va, var_samp(x.floor_count) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_speed_6h' AS col_a, 'year_built' AS col_b, covar_samp(x.avg_wind_speed_6h, x.year_built) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.year_built IS NOT NULL) AS c, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.year_built IS NOT NULL) AS va, var_samp(x.year_built) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.year_built IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_speed_6h' AS col_a, 'latent_y' AS col_b, covar_samp(x.avg_wind_speed_6h, x.latent_y) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS c, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS va, var_samp(x.latent_y) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_speed_6h' AS col_a, 'latent_s' AS col_b, covar_samp(x.avg_wind_speed_6h, x.latent_s) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS c, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS va, var_samp(x.latent_s) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_speed_6h' AS col_a, 'latent_r' AS col_b, covar_samp(x.avg_wind_speed_6h, x.latent_r) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS c, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS va, var_samp(x.latent_r) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_speed_6h' AS col_a, 'avg_air_temperature_6h' AS col_b, covar_samp(x.avg_wind_speed_6h, x.avg_air_temperature_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS c, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_speed_6h' AS col_a, 'avg_cloud_coverage_6h' AS col_b, covar_samp(x.avg_wind_speed_6h, x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS c, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS va, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_speed_6h' AS col_a, 'avg_dew_temperature_6h' AS col_b, covar_samp(x.avg_wind_speed_6h, x.avg_dew_temperature_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS c, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_speed_6h' AS col_a, 'avg_sea_level_pressure_6h' AS col_b, covar_samp(x.avg_wind_speed_6h, x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS c, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS va, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_speed_6h' AS col_a, 'avg_wind_direction_6h' AS col_b, covar_samp(x.avg_wind_speed_6h, x.avg_wind_direction_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS c, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS va, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_speed_6h' AS col_a, 'avg_wind_speed_6h' AS col_b, covar_samp(x.avg_wind_speed_6h, x.avg_wind_speed_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS c, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS va, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_speed_6h' AS col_a, 'season_peak' AS col_b, covar_samp(x.avg_wind_speed_6h, x.season_peak) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS c, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS va, var_samp(x.season_peak) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_speed_6h' AS col_a, 'energy_6h' AS col_b, covar_samp(x.avg_wind_speed_6h, x.energy_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS c, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS va, var_samp(x.energy_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'avg_wind_speed_6h' AS col_a, 'log_energy_6h' AS col_b, covar_samp(x.avg_wind_speed_6h, x.log_energy_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS c, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS va, var_samp(x.log_energy_6h) FILTER (WHERE x.avg_wind_speed_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'season_peak' AS col_a, 'square_feet' AS col_b, covar_samp(x.season_peak, x.square_feet) FILTER (WHERE x.season_peak IS NOT NULL AND x.square_feet IS NOT NULL) AS c, var_samp(x.season_peak) FILTER (WHERE x.season_peak IS NOT NULL AND x.square_feet IS NOT NULL) AS va, var_samp(x.square_feet) FILTER (WHERE x.season_peak IS NOT NULL AND x.square_feet IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'season_peak' AS col_a, 'floor_count' AS col_b, covar_samp(x.season_peak, x.floor_count) FILTER (WHERE x.season_peak IS NOT NULL AND x.floor_count IS NOT NULL) AS c, var_samp(x.season_peak) FILTER (WHERE x.season_peak IS NOT NULL AND x.floor_count IS NOT NULL) AS va, var_samp(x.floor_count) FILTER (WHERE x.season_peak IS NOT NULL AND x.floor_count IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'season_peak' AS col_a, 'year_built' AS col_b, covar_samp(x.season_peak, x.year_built) FILTER (WHERE x.season_peak IS NOT NULL AND x.year_built IS NOT NULL) AS c, var_samp(x.season_peak) FILTER (WHERE x.season_peak IS NOT NULL AND x.year_built IS NOT NULL) AS va, var_samp(x.year_built) FILTER (WHERE x.season_peak IS NOT NULL AND x.year_built IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'season_peak' AS col_a, 'latent_y' AS col_b, covar_samp(x.season_peak, x.latent_y) FILTER (WHERE x.season_peak IS NOT NULL AND x.latent_y IS NOT NULL) AS c, var_samp(x.season_peak) FILTER (WHERE x.season_peak IS NOT NULL AND x.latent_y IS NOT NULL) AS va, var_samp(x.latent_y) FILTER (WHERE x.season_peak IS NOT NULL AND x.latent_y IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'season_peak' AS col_a, 'latent_s' AS col_b, covar_samp(x.season_peak, x.latent_s) FILTER (WHERE x.season_peak IS NOT NULL AND x.latent_s IS NOT NULL) AS c, var_samp(x.season_peak) FILTER (WHERE x.season_peak IS NOT NULL AND x.latent_s IS NOT NULL) AS va, var_samp(x.latent_s) FILTER (WHERE x.season_peak IS NOT NULL AND x.latent_s IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'season_peak' AS col_a, 'latent_r' AS col_b, covar_samp(x.season_peak, x.latent_r) FILTER (WHERE x.season_peak IS NOT NULL AND x.latent_r IS NOT NULL) AS c, var_samp(x.season_peak) FILTER (WHERE x.season_peak IS NOT NULL AND x.latent_r IS NOT NULL) AS va, var_samp(x.latent_r) FILTER (WHERE x.season_peak IS NOT NULL AND x.latent_r IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'season_peak' AS col_a, 'avg_air_temperature_6h' AS col_b, covar_samp(x.season_peak, x.avg_air_temperature_6h) FILTER (WHERE x.season_peak IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS c, var_samp(x.season_peak) FILTER (WHERE x.season_peak IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.season_peak IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'season_peak' AS col_a, 'avg_cloud_coverage_6h' AS col_b, covar_samp(x.season_peak, x.avg_cloud_coverage_6h) FILTER (WHERE x.season_peak IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS c, var_samp(x.season_peak) FILTER (WHERE x.season_peak IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS va, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.season_peak IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'season_peak' AS col_a, 'avg_dew_temperature_6h' AS col_b, covar_samp(x.season_peak, x.avg_dew_temperature_6h) FILTER (WHERE x.season_peak IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS c, var_samp(x.season_peak) FILTER (WHERE x.season_peak IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.season_peak IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'season_peak' AS col_a, 'avg_sea_level_pressure_6h' AS col_b, covar_samp(x.season_peak, x.avg_sea_level_pressure_6h) FILTER (WHERE x.season_peak IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS c, var_samp(x.season_peak) FILTER (WHERE x.season_peak IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS va, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.season_peak IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'season_peak' AS col_a, 'avg_wind_direction_6h' AS col_b, covar_samp(x.season_peak, x.avg_wind_direction_6h) FILTER (WHERE x.season_peak IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS c, var_samp(x.season_peak) FILTER (WHERE x.season_peak IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS va, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.season_peak IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'season_peak' AS col_a, 'avg_wind_speed_6h' AS col_b, covar_samp(x.season_peak, x.avg_wind_speed_6h) FILTER (WHERE x.season_peak IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS c, var_samp(x.season_peak) FILTER (WHERE x.season_peak IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS va, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.season_peak IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'season_peak' AS col_a, 'season_peak' AS col_b, covar_samp(x.season_peak, x.season_peak) FILTER (WHERE x.season_peak IS NOT NULL AND x.season_peak IS NOT NULL) AS c, var_samp(x.season_peak) FILTER (WHERE x.season_peak IS NOT NULL AND x.season_peak IS NOT NULL) AS va, var_samp(x.season_peak) FILTER (WHERE x.season_peak IS NOT NULL AND x.season_peak IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'season_peak' AS col_a, 'energy_6h' AS col_b, covar_samp(x.season_peak, x.energy_6h) FILTER (WHERE x.season_peak IS NOT NULL AND x.energy_6h IS NOT NULL) AS c, var_samp(x.season_peak) FILTER (WHERE x.season_peak IS NOT NULL AND x.energy_6h IS NOT NULL) AS va, var_samp(x.energy_6h) FILTER (WHERE x.season_peak IS NOT NULL AND x.energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'season_peak' AS col_a, 'log_energy_6h' AS col_b, covar_samp(x.season_peak, x.log_energy_6h) FILTER (WHERE x.season_peak IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS c, var_samp(x.season_peak) FILTER (WHERE x.season_peak IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS va, var_samp(x.log_energy_6h) FILTER (WHERE x.season_peak IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'energy_6h' AS col_a, 'square_feet' AS col_b, covar_samp(x.energy_6h, x.square_feet) FILTER (WHERE x.energy_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS c, var_samp(x.energy_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS va, var_samp(x.square_feet) FILTER (WHERE x.energy_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'energy_6h' AS col_a, 'floor_count' AS col_b, covar_samp(x.energy_6h, x.floor_count) FILTER (WHERE x.energy_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS c, var_samp(x.energy_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS va, var_samp(x.floor_count) FILTER (WHERE x.energy_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'energy_6h' AS col_a, 'year_built' AS col_b, covar_samp(x.energy_6h, x.year_built) FILTER (WHERE x.energy_6h IS NOT NULL AND x.year_built IS NOT NULL) AS c, var_samp(x.energy_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.year_built IS NOT NULL) AS va, var_samp(x.year_built) FILTER (WHERE x.energy_6h IS NOT NULL AND x.year_built IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'energy_6h' AS col_a, 'latent_y' AS col_b, covar_samp(x.energy_6h, x.latent_y) FILTER (WHERE x.energy_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS c, var_samp(x.energy_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS va, var_samp(x.latent_y) FILTER (WHERE x.energy_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'energy_6h' AS col_a, 'latent_s' AS col_b, covar_samp(x.energy_6h, x.latent_s) FILTER (WHERE x.energy_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS c, var_samp(x.energy_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS va, var_samp(x.latent_s) FILTER (WHERE x.energy_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'energy_6h' AS col_a, 'latent_r' AS col_b, covar_samp(x.energy_6h, x.latent_r) FILTER (WHERE x.energy_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS c, var_samp(x.energy_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS va, var_samp(x.latent_r) FILTER (WHERE x.energy_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'energy_6h' AS col_a, 'avg_air_temperature_6h' AS col_b, covar_samp(x.energy_6h, x.avg_air_temperature_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS c, var_samp(x.energy_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'energy_6h' AS col_a, 'avg_cloud_coverage_6h' AS col_b, covar_samp(x.energy_6h, x.avg_cloud_coverage_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS c, var_samp(x.energy_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS va, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'energy_6h' AS col_a, 'avg_dew_temperature_6h' AS col_b, covar_samp(x.energy_6h, x.avg_dew_temperature_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS c, var_samp(x.energy_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'energy_6h' AS col_a, 'avg_sea_level_pressure_6h' AS col_b, covar_samp(x.energy_6h, x.avg_sea_level_pressure_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS c, var_samp(x.energy_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS va, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'energy_6h' AS col_a, 'avg_wind_direction_6h' AS col_b, covar_samp(x.energy_6h, x.avg_wind_direction_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS c, var_samp(x.energy_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS va, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'energy_6h' AS col_a, 'avg_wind_speed_6h' AS col_b, covar_samp(x.energy_6h, x.avg_wind_speed_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS c, var_samp(x.energy_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS va, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'energy_6h' AS col_a, 'season_peak' AS col_b, covar_samp(x.energy_6h, x.season_peak) FILTER (WHERE x.energy_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS c, var_samp(x.energy_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS va, var_samp(x.season_peak) FILTER (WHERE x.energy_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'energy_6h' AS col_a, 'energy_6h' AS col_b, covar_samp(x.energy_6h, x.energy_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS c, var_samp(x.energy_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS va, var_samp(x.energy_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'energy_6h' AS col_a, 'log_energy_6h' AS col_b, covar_samp(x.energy_6h, x.log_energy_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS c, var_samp(x.energy_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS va, var_samp(x.log_energy_6h) FILTER (WHERE x.energy_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'log_energy_6h' AS col_a, 'square_feet' AS col_b, covar_samp(x.log_energy_6h, x.square_feet) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS c, var_samp(x.log_energy_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS va, var_samp(x.square_feet) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.square_feet IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'log_energy_6h' AS col_a, 'floor_count' AS col_b, covar_samp(x.log_energy_6h, x.floor_count) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS c, var_samp(x.log_energy_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS va, var_samp(x.floor_count) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.floor_count IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'log_energy_6h' AS col_a, 'year_built' AS col_b, covar_samp(x.log_energy_6h, x.year_built) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.year_built IS NOT NULL) AS c, var_samp(x.log_energy_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.year_built IS NOT NULL) AS va, var_samp(x.year_built) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.year_built IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'log_energy_6h' AS col_a, 'latent_y' AS col_b, covar_samp(x.log_energy_6h, x.latent_y) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS c, var_samp(x.log_energy_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS va, var_samp(x.latent_y) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.latent_y IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'log_energy_6h' AS col_a, 'latent_s' AS col_b, covar_samp(x.log_energy_6h, x.latent_s) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS c, var_samp(x.log_energy_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS va, var_samp(x.latent_s) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.latent_s IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'log_energy_6h' AS col_a, 'latent_r' AS col_b, covar_samp(x.log_energy_6h, x.latent_r) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS c, var_samp(x.log_energy_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS va, var_samp(x.latent_r) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.latent_r IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'log_energy_6h' AS col_a, 'avg_air_temperature_6h' AS col_b, covar_samp(x.log_energy_6h, x.avg_air_temperature_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS c, var_samp(x.log_energy_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_air_temperature_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.avg_air_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'log_energy_6h' AS col_a, 'avg_cloud_coverage_6h' AS col_b, covar_samp(x.log_energy_6h, x.avg_cloud_coverage_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS c, var_samp(x.log_energy_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS va, var_samp(x.avg_cloud_coverage_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.avg_cloud_coverage_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'log_energy_6h' AS col_a, 'avg_dew_temperature_6h' AS col_b, covar_samp(x.log_energy_6h, x.avg_dew_temperature_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS c, var_samp(x.log_energy_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS va, var_samp(x.avg_dew_temperature_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.avg_dew_temperature_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'log_energy_6h' AS col_a, 'avg_sea_level_pressure_6h' AS col_b, covar_samp(x.log_energy_6h, x.avg_sea_level_pressure_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS c, var_samp(x.log_energy_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS va, var_samp(x.avg_sea_level_pressure_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.avg_sea_level_pressure_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'log_energy_6h' AS col_a, 'avg_wind_direction_6h' AS col_b, covar_samp(x.log_energy_6h, x.avg_wind_direction_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS c, var_samp(x.log_energy_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS va, var_samp(x.avg_wind_direction_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.avg_wind_direction_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'log_energy_6h' AS col_a, 'avg_wind_speed_6h' AS col_b, covar_samp(x.log_energy_6h, x.avg_wind_speed_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS c, var_samp(x.log_energy_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS va, var_samp(x.avg_wind_speed_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.avg_wind_speed_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'log_energy_6h' AS col_a, 'season_peak' AS col_b, covar_samp(x.log_energy_6h, x.season_peak) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS c, var_samp(x.log_energy_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS va, var_samp(x.season_peak) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.season_peak IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'log_energy_6h' AS col_a, 'energy_6h' AS col_b, covar_samp(x.log_energy_6h, x.energy_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS c, var_samp(x.log_energy_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS va, var_samp(x.energy_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.energy_6h IS NOT NULL) AS vb FROM x
    UNION ALL
    SELECT 'log_energy_6h' AS col_a, 'log_energy_6h' AS col_b, covar_samp(x.log_energy_6h, x.log_energy_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS c, var_samp(x.log_energy_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS va, var_samp(x.log_energy_6h) FILTER (WHERE x.log_energy_6h IS NOT NULL AND x.log_energy_6h IS NOT NULL) AS vb FROM x
)
SELECT col_a, col_b, CASE WHEN va > 0 AND vb > 0 THEN LEAST(1.0, GREATEST(-1.0, c / sqrt(va * vb))) END AS corr FROM moments
