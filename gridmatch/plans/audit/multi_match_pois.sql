SELECT poi_id, list(grid_code ORDER BY grid_code) AS grid_codes, count(*)::INT AS grid_count,
       count(DISTINCT grid_district)::INT AS district_count
FROM poi_matches GROUP BY poi_id HAVING count(*) > 1
