WITH boxes AS (
    SELECT shape.code AS grid_code,
           generate_series(min(x) >> 15, max(x) >> 15) AS cell_columns,
           generate_series(min(y) >> 15, max(y) >> 15) AS cell_rows
    FROM all_edges JOIN place_indexes ON place = a
    WHERE shape.layer = 'text' GROUP BY shape
),
cells AS (
    SELECT grid_code, flatten([[(x >> i) & 1, (y >> i) & 1] FOR i IN range(14, -1, -1)]) AS bits
    FROM boxes, unnest(cell_columns) c(x), unnest(cell_rows) r(y)
),
digits AS (
    SELECT grid_code,
           [list_sum([bits[5 * i + j] << (5 - j) FOR j IN range(1, 6)]) FOR i IN range(6)] AS ds
    FROM cells
)
SELECT array_to_string(['0123456789bcdefghjkmnpqrstuvwxyz'[d::INT + 1] FOR d IN ds], '') AS geohash,
       grid_code, geohash IS NOT DISTINCT FROM hash[:6] AS is_center_cell
FROM digits JOIN text_shapes USING (grid_code) LEFT JOIN place_hashes ON place = center
