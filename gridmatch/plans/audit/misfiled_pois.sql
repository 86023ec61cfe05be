SELECT poi_id, district_code AS filed_district,
       arg_min(grid_district, grid_code) AS found_district, min(grid_code) AS grid_code
FROM poi_matches
WHERE grid_district IS NOT NULL
GROUP BY poi_id, district_code
HAVING bool_and(district_code IS DISTINCT FROM grid_district)
