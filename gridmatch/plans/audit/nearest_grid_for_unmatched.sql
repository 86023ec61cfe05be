WITH lost AS (
    SELECT poi_id, place FROM poi_points ANTI JOIN poi_matches USING (poi_id) WHERE place IS NOT NULL
),
nearest AS (
    SELECT DISTINCT ON (poi_id) poi_id, grid_code,
           2 * 6371008.8 * asin(sqrt(least(1, sin(radians(center.lat - place.lat) / 2) ** 2
               + cos(radians(place.lat)) * cos(radians(center.lat))
               * sin(radians(center.lon - place.lon) / 2) ** 2))) AS distance_m
    FROM lost JOIN typed_shapes ON center.lat BETWEEN place.lat - 0.01 AND place.lat + 0.01
    WHERE ring IS NOT NULL AND distance_m <= 1000
    ORDER BY round(distance_m, 2), grid_code
)
SELECT poi_id, grid_code, distance_m FROM lost LEFT JOIN nearest USING (poi_id)
