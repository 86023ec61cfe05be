SELECT g.grid_code,
       'POLYGON ((' || array_to_string(corners, ', ') || ', ' || corners[1] || '))' AS polygon,
       min_lat, max_lat, min_lon, max_lon
FROM store_grids g
LEFT JOIN corner_texts t ON t.layer = 'text' AND t.grid_code = g.grid_code
LEFT JOIN all_shapes s ON s.layer = 'text' AND s.code = g.grid_code
