-- Three hottest and three coldest months per site.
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
)
SELECT * FROM extremes
