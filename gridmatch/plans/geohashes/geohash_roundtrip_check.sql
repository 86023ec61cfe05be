SELECT point_id, hash AS geohash,
       (y + 0.5) * (180 / 2 ** 30) - 90 AS cell_lat,
       (x + 0.5) * (360 / 2 ** 30) - 180 AS cell_lon,
       place.lat NOT IN (y * (180 / 2 ** 30) - 90, 90)
           AND place.lon NOT IN (x * (360 / 2 ** 30) - 180, 180) AS strictly_inside
FROM reading_points JOIN place_indexes USING (place) JOIN place_hashes USING (place)
