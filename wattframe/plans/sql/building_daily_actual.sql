-- Metered energy per building and UTC date; all-null days are 0.
WITH r AS (
    SELECT DISTINCT building_id, timezone('UTC', ts) AS t, value, row_id
    FROM meter_readings WHERE ts IS NOT NULL
)
SELECT building_id, CAST(t AS DATE) AS date, COALESCE(SUM(value), 0.0) AS real_daily
FROM r GROUP BY 1, 2
