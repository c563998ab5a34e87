-- Every reading with its UTC date, hour and block label.
SELECT
    building_id, meter_type, timezone('UTC', ts) AS ts, value, row_id,
    CAST(timezone('UTC', ts) AS DATE) AS date,
    CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour,
    CASE WHEN ts IS NULL THEN NULL
         WHEN hour(timezone('UTC', ts)) < 6 THEN '00-06' WHEN hour(timezone('UTC', ts)) < 12 THEN '06-12'
         WHEN hour(timezone('UTC', ts)) < 18 THEN '12-18' ELSE '18-24' END AS hour_block
FROM meter_readings
