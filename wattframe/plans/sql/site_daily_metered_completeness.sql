-- Metered site-days in the site-day record layout, with block coverage and completeness.
WITH r AS (
    SELECT DISTINCT building_id, timezone('UTC', ts) AS t, value, row_id
    FROM meter_readings WHERE ts IS NOT NULL
),
blocks AS (
    SELECT building_id, CAST(t AS DATE) AS date,
           CASE WHEN hour(t) < 6 THEN 0 WHEN hour(t) < 12 THEN 6 WHEN hour(t) < 18 THEN 12 ELSE 18 END AS start_hour,
           SUM(value) AS energy
    FROM r GROUP BY 1, 2, 3
),
sites AS (SELECT DISTINCT building_id, site_id FROM building_info),
counts AS (
    SELECT site_id, CAST(COUNT(DISTINCT building_id) AS BIGINT) AS site_building_count
    FROM building_info GROUP BY site_id
),
agg AS (
    SELECT s.site_id, b.date,
           SUM(b.energy) AS daily_consumption_site,
           MIN(CAST(b.date AS TIMESTAMP) + to_hours(b.start_hour)) AS wdw_start,
           MAX(CAST(b.date AS TIMESTAMP) + to_hours(b.start_hour + 6)) AS wdw_end,
           CAST(COUNT(*) AS BIGINT) AS building_block_count,
           list_filter(['00-06', '06-12', '12-18', '18-24'],
                       lambda x: list_contains(list(lpad(CAST(b.start_hour AS VARCHAR), 2, '0') || '-' || lpad(CAST(b.start_hour + 6 AS VARCHAR), 2, '0')), x)) AS observed_hour_blocks
    FROM blocks b JOIN sites s USING (building_id)
    GROUP BY 1, 2
)
SELECT a.site_id, a.date, a.daily_consumption_site, a.wdw_end AS event_time, a.wdw_start, a.wdw_end,
       a.building_block_count,
       CAST(len(a.observed_hour_blocks) AS BIGINT) AS hour_block_count,
       a.observed_hour_blocks,
       list_filter(['00-06', '06-12', '12-18', '18-24'], lambda x: NOT list_contains(a.observed_hour_blocks, x)) AS missing_hour_blocks,
       len(a.observed_hour_blocks) = 4 AS has_all_hour_blocks,
       c.site_building_count,
       c.site_building_count * 4 AS expected_block_count,
       (len(a.observed_hour_blocks) = 4) AND (a.building_block_count >= c.site_building_count * 4) AS is_complete_day,
       a.site_id || '|' || strftime(a.date, '%Y-%m-%d') AS record_key
FROM agg a LEFT JOIN counts c USING (site_id)
