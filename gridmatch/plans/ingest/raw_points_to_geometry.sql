SELECT point_id, device_id, event_time, 'POINT (' || lon_lat || ')' AS geometry, hash[:6] AS geohash
FROM reading_points JOIN place_texts USING (place) JOIN place_hashes USING (place)
