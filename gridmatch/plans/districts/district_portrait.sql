WITH store_loads AS (
    SELECT grid_code, count(*) AS stores
    FROM store_points JOIN typed_homes USING (place) GROUP BY grid_code
)
SELECT district_code, count(*) AS grid_count, sum(g.poi_count)::BIGINT AS poi_count,
       coalesce(sum(stores), 0)::BIGINT AS store_count,
       sum(g.poi_count) / sum(stores) AS pois_per_store
FROM typed_loads g LEFT JOIN store_loads USING (grid_code)
GROUP BY district_code
