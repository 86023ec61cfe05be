WITH distances AS (
    SELECT p.place, store_id,
           2 * 6371008.8 * asin(sqrt(least(1, sin(radians(s.place.lat - p.place.lat) / 2) ** 2
               + cos(radians(p.place.lat)) * cos(radians(s.place.lat))
               * sin(radians(s.place.lon - p.place.lon) / 2) ** 2))) AS metres,
           (round(metres * 100)::HUGEINT << 64) + store_id AS ranking, poi_id
    FROM poi_points p, store_points s WHERE p.place IS NOT NULL AND s.place IS NOT NULL
)
SELECT poi_id, store_id, distance_m
FROM poi_points
LEFT JOIN (
    SELECT poi_id, arg_min(store_id, ranking) AS store_id, arg_min(metres, ranking) AS distance_m
    FROM distances GROUP BY poi_id
) USING (poi_id)
WHERE place IS NOT NULL
