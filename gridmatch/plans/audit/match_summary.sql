SELECT (SELECT count(*) FROM pois) AS poi_rows,
       (SELECT count(*) FROM poi_points) AS poi_count,
       (SELECT count(*) FROM poi_points WHERE place IS NULL) AS invalid_pois,
       (SELECT count(DISTINCT poi_id) FROM poi_matches) AS matched_pois,
       (SELECT count(place) FROM poi_points ANTI JOIN poi_matches USING (poi_id)) AS unmatched_pois,
       count(*) AS grid_count,
       count(ring) AS usable_grids,
       count(ring) FILTER (grid_code NOT IN (SELECT grid_code FROM poi_matches)) AS empty_grids,
       count(DISTINCT district_code) AS district_count
FROM typed_shapes
