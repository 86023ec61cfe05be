SELECT district_code,
       row_number() OVER (district ORDER BY poi_count DESC, grid_code)::INT AS grid_rank,
       grid_code, poi_count, poi_count / sum(poi_count) OVER district AS district_share
FROM typed_loads WHERE district_code IS NOT NULL AND poi_count > 0
WINDOW district AS (PARTITION BY district_code)
QUALIFY grid_rank <= 10
