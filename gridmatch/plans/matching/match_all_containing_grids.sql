SELECT poi_id, grid_code,
       row_number() OVER (PARTITION BY poi_id ORDER BY grid_code)::INT AS match_rank,
       coalesce(district_code = grid_district, false) AS same_district
FROM poi_matches
