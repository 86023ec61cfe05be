SELECT district_code,
       count(grid_code) AS grid_count,
       count(poi_id) AS poi_count,
       count(poi_id) FILTER (place IS NULL) AS invalid_count,
       count(*) FILTER (poi_id IN (SELECT poi_id FROM poi_matches)) AS matched_count,
       count(*) FILTER (poi_id IN (
           SELECT poi_id FROM poi_matches WHERE district_code = grid_district)) AS own_district_count,
       matched_count / nullif(poi_count, 0) AS match_rate
FROM (SELECT * FROM poi_points UNION ALL BY NAME SELECT * FROM typed_shapes)
GROUP BY district_code
