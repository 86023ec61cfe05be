WITH bends AS (
    SELECT e.shape.code AS grid_code,
           list((e.b.lon - e.a.lon) * (f.b.lat - f.a.lat)
                - (e.b.lat - e.a.lat) * (f.b.lon - f.a.lon)) AS turns
    FROM proper_edges e
    JOIN proper_edges f ON f.shape = e.shape AND f.edge_no = e.edge_no % e.edge_count + 1
    WHERE e.shape.layer = 'typed' GROUP BY e.shape
)
SELECT grid_code,
       CASE WHEN g.ring IS NULL THEN 'unusable'
            WHEN turns IS NULL OR len([t FOR t IN turns IF t != 0]) = 0 THEN 'flat'
            WHEN signed_area IS NULL THEN 'crossed'
            WHEN list_min(turns) < 0 AND list_max(turns) > 0 THEN 'concave'
            ELSE 'convex' END AS shape,
       signed_area < 0 AS clockwise
FROM typed_shapes g
LEFT JOIN bends USING (grid_code)
LEFT JOIN simple_shapes ON layer = 'typed' AND code = grid_code
