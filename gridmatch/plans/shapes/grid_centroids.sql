SELECT grid_code, centroid.lat AS centroid_lat, centroid.lon AS centroid_lon,
       abs(signed_area) AS area, t.hash[:6] AS centroid_geohash, m.hash[:6] AS center_geohash,
       if(center IS NULL, NULL, c.code IS NOT NULL) AS holds_center
FROM typed_shapes
JOIN simple_shapes s ON s.layer = 'typed' AND s.code = grid_code
JOIN place_hashes t ON t.place = centroid
LEFT JOIN place_hashes m ON m.place = center
LEFT JOIN containments c ON c.layer = 'typed' AND c.code = grid_code AND c.place = center
