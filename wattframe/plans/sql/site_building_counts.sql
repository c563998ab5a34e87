-- Distinct buildings per site.
SELECT site_id, CAST(COUNT(DISTINCT building_id) AS BIGINT) AS site_building_count
FROM building_info
GROUP BY site_id
