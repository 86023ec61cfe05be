SELECT hash[:n] AS geohash, n::INT AS geohash_length, count(*) AS poi_count,
       avg(place.lat) AS mean_lat, avg(place.lon) AS mean_lon
FROM poi_points JOIN place_hashes USING (place), range(1, 9) lengths(n)
GROUP BY ALL
