SELECT zone_id, store_id,
       CASE WHEN s.id IS NOT NULL THEN 'simple'
            WHEN zone_id IN (SELECT id FROM all_shapes WHERE layer = 'zone') THEN 'degenerate'
            ELSE 'unusable' END AS shape,
       abs(signed_area) AS area
FROM trade_zones LEFT JOIN simple_shapes s ON layer = 'zone' AND s.id = zone_id
