SELECT poi_id, district_code, coalesce(grid_code, '') AS grid_code
FROM poi_points LEFT JOIN typed_homes USING (place)
