SELECT district_code, coalesce((district_code % n + n) % n, n)::INT AS bucket,
       count(*) FILTER (is_grid) AS grid_rows, count(*) FILTER (NOT is_grid) AS poi_rows
FROM (
    SELECT district_code, true AS is_grid FROM poi_grids
    UNION ALL SELECT district_code, false FROM pois
), (SELECT greatest(count(DISTINCT district_code), 1) AS n FROM poi_grids)
GROUP BY ALL
