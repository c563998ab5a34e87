-- Metered energy per site and UTC date through the one-row-per-building register.
WITH r AS (
    SELECT DISTINCT building_id, timezone('UTC', ts) AS t, value, row_id
    FROM meter_readings WHERE ts IS NOT NULL
),
dim AS (
    SELECT building_id, site_id FROM (
        SELECT *, row_number() OVER (PARTITION BY building_id ORDER BY row_id COLLATE "C") AS rn
        FROM building_info
    ) WHERE rn = 1
)
SELECT d.site_id, CAST(r.t AS DATE) AS date, COALESCE(SUM(r.value), 0.0) AS real_daily
FROM r JOIN dim d USING (building_id)
GROUP BY 1, 2
