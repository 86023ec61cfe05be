SELECT store_id, coalesce(h.grid_code, '') AS old_grid_code,
       coalesce(revised.grid_code, '') AS new_grid_code
FROM store_points
LEFT JOIN text_homes h USING (place)
LEFT JOIN (
    SELECT place, min(grid_code) AS grid_code FROM period_containments
    WHERE valid_to IS NULL GROUP BY place
) revised USING (place)
WHERE old_grid_code != new_grid_code
