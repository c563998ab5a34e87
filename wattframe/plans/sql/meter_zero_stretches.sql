-- Runs of zero readings of a day or more per building and meter.
WITH once AS (
    SELECT DISTINCT building_id, lower(trim(meter_type, ' ')) AS meter, ts, value, row_id
    FROM meter_readings WHERE ts IS NOT NULL AND value IS NOT NULL
),
times AS (
    SELECT building_id, meter, ts, bool_and(value = 0) AS zero, count(*) AS readings FROM once GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY building_id, meter ORDER BY ts)
        - row_number() OVER (PARTITION BY building_id, meter, zero ORDER BY ts) AS run
    FROM times
)
SELECT building_id, meter, min(ts) AS start_ts, max(ts) AS end_ts, CAST(sum(readings) AS BIGINT) AS readings
FROM numbered WHERE zero GROUP BY building_id, meter, run
HAVING max(ts) >= min(ts) + INTERVAL 24 HOURS
