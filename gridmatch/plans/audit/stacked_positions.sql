SELECT place.lat, place.lon, count(*) AS poi_count, count(DISTINCT address) AS address_count,
       grid_code, count(*) / any_value(g.poi_count) AS grid_share
FROM poi_points LEFT JOIN typed_homes USING (place) LEFT JOIN typed_loads g USING (grid_code)
WHERE place IS NOT NULL
GROUP BY place, grid_code HAVING count(*) >= 5
