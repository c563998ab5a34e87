-- Sites and their buildings in the retained serving feeds, in display order.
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
retained AS (SELECT * FROM latest WHERE date >= (SELECT MAX(date) FROM latest) - INTERVAL 29 DAY),
recent AS (SELECT * FROM latest ORDER BY message_ts DESC, partition DESC, "offset" DESC LIMIT 5000),
pairs AS (
    SELECT DISTINCT site_id, building_id FROM (
        SELECT site_id, building_id FROM retained UNION ALL SELECT site_id, building_id FROM recent
    )
),
sites AS (
    SELECT DISTINCT site_id FROM (
        SELECT site_id FROM pairs UNION ALL SELECT site_id FROM rollup WHERE date >= (SELECT MAX(date) FROM rollup) - INTERVAL 29 DAY
    ) WHERE site_id IS NOT NULL
),
blists AS (
    SELECT site_id, list(building_id ORDER BY CASE WHEN regexp_full_match(building_id, '[0-9]+') THEN 0 ELSE 1 END, CASE WHEN regexp_full_match(building_id, '[0-9]+') THEN CAST(building_id AS DECIMAL(38,0)) END, building_id) AS building_ids
    FROM pairs WHERE building_id IS NOT NULL GROUP BY site_id
)
SELECT s.site_id, CAST(row_number() OVER (ORDER BY CASE WHEN regexp_full_match(s.site_id, '[0-9]+') THEN 0 ELSE 1 END, CASE WHEN regexp_full_match(s.site_id, '[0-9]+') THEN CAST(s.site_id AS DECIMAL(38,0)) END, s.site_id) AS INTEGER) AS site_rank, COALESCE(b.building_ids, CAST([] AS VARCHAR[])) AS building_ids FROM sites s LEFT JOIN blists b USING (site_id)
