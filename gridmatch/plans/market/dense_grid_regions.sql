WITH RECURSIVE dense AS (SELECT grid_code, poi_count FROM typed_loads WHERE poi_count >= 15),
links AS MATERIALIZED (
    SELECT * FROM neighbourhoods WHERE layer = 'typed' AND member IN (SELECT grid_code FROM dense)
),
reached(origin, grid_code) AS (
    SELECT grid_code, grid_code FROM dense
    UNION
    SELECT origin, member FROM reached JOIN links USING (grid_code) WHERE member > origin
)
SELECT grid_code, region_code, count(*) OVER region AS region_grids,
       (sum(poi_count) OVER region)::BIGINT AS region_pois
FROM dense JOIN (SELECT grid_code, min(origin) AS region_code FROM reached GROUP BY ALL) USING (grid_code)
WINDOW region AS (PARTITION BY region_code)
