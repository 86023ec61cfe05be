SELECT source, record_id, h.hash[:6] AS geohash, coalesce(min(code), '') AS grid_code,
       coalesce(min(code) FILTER (m.hash[:6] = h.hash[:6]), '') AS center_grid_code
FROM (
    SELECT 'stores' AS source, store_id AS record_id, place FROM store_points
    UNION ALL SELECT 'pois', poi_id, place FROM poi_points
    UNION ALL SELECT 'raw_points', point_id, place FROM reading_points) r
LEFT JOIN place_hashes h ON h.place = r.place
LEFT JOIN (SELECT * FROM containments WHERE layer = 'text') c ON c.place = r.place
LEFT JOIN text_shapes g ON g.grid_code = code
LEFT JOIN place_hashes m ON m.place = g.center
GROUP BY source, record_id, h.hash
