SELECT city_code, brand_id, count(*) AS store_count, count(DISTINCT grid_code) AS grid_count,
       count(DISTINCT grid_code) FILTER (grid_brands = 1) AS sole_grid_count,
       grid_count / any_value(city_grids) AS coverage
FROM (
    SELECT *, count(DISTINCT brand_id) OVER (PARTITION BY grid_code) AS grid_brands,
           count(DISTINCT grid_code) OVER (PARTITION BY city_code) AS city_grids
    FROM housed_stores WHERE city_code IS NOT NULL AND brand_id IS NOT NULL)
GROUP BY city_code, brand_id
