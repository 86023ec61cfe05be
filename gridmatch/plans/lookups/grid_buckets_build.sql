SELECT hash[:6] AS geohash,
       list(grid_code ORDER BY grid_code) AS grid_codes,
       list('POLYGON ((' || array_to_string(corners || [corners[1]], ', ') || '))'
            ORDER BY grid_code) AS polygons,
       count(*) AS grid_count
FROM text_shapes JOIN corner_texts USING (grid_code) JOIN place_hashes ON place = center
WHERE layer = 'text'
GROUP BY geohash
