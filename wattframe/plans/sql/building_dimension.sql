-- One register row per building: the smallest row_id as text.
SELECT site_id, building_id, primary_use, square_feet, floor_count, row_id, year_built, latent_y, latent_s, latent_r
FROM (
    SELECT *, row_number() OVER (PARTITION BY building_id ORDER BY row_id COLLATE "C") AS rn
    FROM building_info
)
WHERE rn = 1
