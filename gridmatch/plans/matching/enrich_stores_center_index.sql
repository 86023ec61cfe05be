SELECT s.* EXCLUDE (place), coalesce(grid_code, '') AS grid_code
FROM store_points s
LEFT JOIN (
    SELECT c.place, min(grid_code) AS grid_code
    FROM containments c
    JOIN text_shapes ON layer = 'text' AND grid_code = code
    JOIN place_hashes p ON p.place = c.place
    JOIN place_hashes m ON m.place = center
    WHERE p.hash[:6] = m.hash[:6]
    GROUP BY c.place
) USING (place)
