SELECT point_id, geohash, store_id, name AS store_name, grid_code,
       if(grid_code IS NULL, NULL, c.code IS NOT NULL) AS grid_contains
FROM (
    SELECT point_id, place, hash[:6] AS geohash
    FROM reading_points LEFT JOIN place_hashes USING (place)
) p
LEFT JOIN store_lookup USING (geohash)
LEFT JOIN stores USING (store_id)
LEFT JOIN grid_lookup USING (geohash)
LEFT JOIN containments c ON layer = 'text' AND c.code = grid_code AND c.place = p.place
