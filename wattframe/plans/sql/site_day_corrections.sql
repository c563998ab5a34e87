-- Site-days whose newest block forecasts differ from the first ones.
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
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY message_ts, partition, "offset") AS first_rn,
        row_number() OVER (PARTITION BY record_key ORDER BY event_time DESC, message_ts DESC, partition DESC, "offset" DESC) AS newest_rn
    FROM decoded
),
old AS (SELECT site_id, date, record_key, hour_block, energy_consumption_6h AS energy FROM ranked WHERE first_rn = 1),
new AS (SELECT site_id, date, record_key, hour_block, energy_consumption_6h AS energy FROM ranked WHERE newest_rn = 1),
pairs AS (
    SELECT COALESCE(old.site_id, new.site_id) AS site_id, COALESCE(old.date, new.date) AS date, old.energy AS old_energy, new.energy AS new_energy,
        old.record_key IS NULL OR new.record_key IS NULL OR old.hour_block <> new.hour_block OR old.energy IS DISTINCT FROM new.energy AS changed
    FROM old FULL JOIN new ON old.record_key = new.record_key AND old.site_id = new.site_id AND old.date = new.date
)
SELECT site_id, date, count(*) FILTER (WHERE changed) AS changed_blocks, sum(old_energy) AS published_total, sum(new_energy) AS corrected_total
FROM pairs GROUP BY site_id, date HAVING count(*) FILTER (WHERE changed) > 0
