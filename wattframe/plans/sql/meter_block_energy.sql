-- Metered energy per building, UTC date and 6-hour block; each row_id once.
WITH r AS (
    SELECT DISTINCT building_id, timezone('UTC', ts) AS t, value, row_id
    FROM meter_readings
    WHERE ts IS NOT NULL
)
SELECT
    building_id,
    CAST(t AS DATE) AS date,
    CASE WHEN hour(t) < 6 THEN '00-06' WHEN hour(t) < 12 THEN '06-12'
         WHEN hour(t) < 18 THEN '12-18' ELSE '18-24' END AS hour_block,
    SUM(value) AS energy_6h
FROM r
GROUP BY 1, 2, 3
