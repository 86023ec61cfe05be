SELECT s.* EXCLUDE (place), coalesce(grid_code, '') AS grid_code
FROM store_points s LEFT JOIN text_homes USING (place)
