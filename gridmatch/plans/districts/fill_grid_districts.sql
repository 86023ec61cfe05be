WITH RECURSIVE reached(grid_code, district_code, hops) USING KEY (grid_code) AS (
    SELECT grid_code, district_code, 0 FROM typed_shapes
    WHERE ring IS NOT NULL AND district_code IS NOT NULL
    UNION ALL
    SELECT member, min(district_code), min(hops) + 1
    FROM reached JOIN neighbourhoods USING (grid_code)
    WHERE layer = 'typed' AND member NOT IN (SELECT grid_code FROM recurring.reached)
    GROUP BY member
)
SELECT grid_code, reached.district_code, hops
FROM typed_shapes LEFT JOIN reached USING (grid_code) WHERE ring IS NOT NULL
