SELECT zone_id, store_id, 'POINT (' || lon_lat || ')' AS store_point,
       if(s.place IS NULL, NULL, c.id IS NOT NULL) AS holds_store,
       hash[:6] AS centroid_geohash
FROM trade_zones
JOIN all_shapes z ON z.layer = 'zone' AND z.id = zone_id
LEFT JOIN shape_measures USING (shape)
LEFT JOIN store_points s USING (store_id)
LEFT JOIN place_hashes h ON h.place = centroid
LEFT JOIN place_texts t ON t.place = s.place
LEFT JOIN containments c ON c.layer = 'zone' AND c.id = zone_id AND c.place = s.place
