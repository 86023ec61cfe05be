WITH presence AS (
    SELECT grid_code, brand_id, count(*) OVER (PARTITION BY brand_id) AS grids
    FROM housed_stores WHERE brand_id IS NOT NULL GROUP BY grid_code, brand_id
)
SELECT a.brand_id AS brand_a, b.brand_id AS brand_b, count(*) AS shared_grids,
       a.grids AS grids_a, b.grids AS grids_b,
       count(*) * (SELECT count(DISTINCT grid_code) FROM presence) / (a.grids * b.grids) AS lift
FROM presence a JOIN presence b ON a.grid_code = b.grid_code AND a.brand_id < b.brand_id
GROUP BY a.brand_id, b.brand_id, a.grids, b.grids
