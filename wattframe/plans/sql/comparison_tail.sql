-- The 30 latest matched days per site and per building with finite values.
WITH fm AS (
    SELECT partition, "offset", timezone('UTC', "timestamp") AS message_ts, decode(value) AS v FROM block_forecast_messages
),
fj AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM fm),
ff AS (
    SELECT partition, "offset", message_ts,
        json_extract_string(o, '$.record_key') AS record_key,
        timezone('UTC', TRY_CAST(json_extract_string(o, '$.wdw_start') AS TIMESTAMPTZ)) AS wdw_start,
        timezone('UTC', TRY_CAST(json_extract_string(o, '$.wdw_end') AS TIMESTAMPTZ)) AS wdw_end,
        CAST(try_strptime(json_extract_string(o, '$.date'), '%Y-%m-%d') AS DATE) AS date,
        json_extract_string(o, '$.hour_block') AS hour_block,
        json_extract_string(o, '$.building_id') AS building_id,
        json_extract_string(o, '$.site_id') AS site_id,
        TRY_CAST(json_extract_string(o, '$.energy_consumption_6h') AS DOUBLE) AS energy_consumption_6h,
        timezone('UTC', TRY_CAST(json_extract_string(o, '$.event_time') AS TIMESTAMPTZ)) AS event_time,
        TRY_CAST(json_extract_string(o, '$.weather_rows_in_block') AS DOUBLE) AS wr
    FROM fj
),
decoded AS (
    SELECT partition, "offset", message_ts, record_key, wdw_start, wdw_end, date, hour_block, building_id, site_id,
        energy_consumption_6h, event_time,
        CASE WHEN isfinite(wr) AND wr = floor(wr) THEN CAST(wr AS BIGINT) END AS weather_rows_in_block
    FROM ff
    WHERE record_key IS NOT NULL AND site_id IS NOT NULL AND building_id IS NOT NULL AND date IS NOT NULL
      AND hour_block IS NOT NULL AND event_time IS NOT NULL
),
first_seen AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY message_ts, partition, "offset") AS rn FROM decoded
    ) WHERE rn = 1
),
counts AS (
    SELECT site_id, CAST(COUNT(DISTINCT building_id) AS BIGINT) AS site_building_count FROM building_info GROUP BY site_id
),
agg AS (
    SELECT site_id, date, SUM(energy_consumption_6h) AS daily_consumption_site, MAX(event_time) AS event_time,
        MIN(wdw_start) AS wdw_start, MAX(wdw_end) AS wdw_end, CAST(COUNT(*) AS BIGINT) AS building_block_count,
        list_filter(['00-06', '06-12', '12-18', '18-24'], lambda x: list_contains(list(hour_block), x)) AS observed_hour_blocks
    FROM first_seen GROUP BY site_id, date
),
rollup AS (
    SELECT a.site_id, a.date, a.daily_consumption_site, a.event_time, a.wdw_start, a.wdw_end, a.building_block_count,
        CAST(len(a.observed_hour_blocks) AS BIGINT) AS hour_block_count, a.observed_hour_blocks,
        list_filter(['00-06', '06-12', '12-18', '18-24'], lambda x: NOT list_contains(a.observed_hour_blocks, x)) AS missing_hour_blocks,
        len(a.observed_hour_blocks) = 4 AS has_all_hour_blocks,
        c.site_building_count, c.site_building_count * 4 AS expected_block_count,
        (len(a.observed_hour_blocks) = 4) AND (a.building_block_count >= c.site_building_count * 4) AS is_complete_day,
        a.site_id || '|' || strftime(a.date, '%Y-%m-%d') AS record_key
    FROM agg a LEFT JOIN counts c USING (site_id)
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY message_ts DESC, partition DESC, "offset" DESC) AS rn FROM decoded
    ) WHERE rn = 1
),
readings AS (
    SELECT DISTINCT building_id, timezone('UTC', ts) AS t, value, row_id FROM meter_readings WHERE ts IS NOT NULL
),
dim AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY building_id ORDER BY row_id COLLATE "C") AS rn FROM building_info
    ) WHERE rn = 1
),
site_actual AS (
    SELECT d.site_id, CAST(r.t AS DATE) AS date, COALESCE(SUM(r.value), 0.0) AS real_daily
    FROM readings r JOIN dim d USING (building_id) GROUP BY 1, 2
),
building_actual AS (
    SELECT building_id, CAST(t AS DATE) AS date, COALESCE(SUM(value), 0.0) AS real_daily FROM readings GROUP BY 1, 2
),
site_cmp AS (
    SELECT r.site_id, r.date, r.daily_consumption_site AS predicted_daily, a.real_daily
    FROM rollup r JOIN site_actual a ON a.site_id = r.site_id AND a.date = r.date
),
building_pred AS (SELECT site_id, building_id, date, SUM(COALESCE(energy_consumption_6h, 0.0)) AS predicted_daily, CAST(COUNT(*) AS BIGINT) AS block_count FROM latest GROUP BY 1, 2, 3),
building_cmp AS (
    SELECT p.site_id, p.building_id, p.date, p.predicted_daily, a.real_daily
    FROM building_pred p JOIN building_actual a ON a.building_id = p.building_id AND a.date = p.date
),
both_levels AS (
    SELECT 'site' AS level, site_id AS entity_id, date, predicted_daily, real_daily FROM site_cmp
    UNION ALL
    SELECT 'building', building_id, date, predicted_daily, real_daily FROM building_cmp
),
finite AS (SELECT * FROM both_levels WHERE isfinite(predicted_daily) AND isfinite(real_daily))
SELECT level, entity_id, date, predicted_daily, real_daily FROM (SELECT *, row_number() OVER (PARTITION BY level, entity_id ORDER BY date DESC) AS rn FROM finite) WHERE rn <= 30
