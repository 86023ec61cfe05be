SELECT grid_code, store_count,
       count(*) FILTER (on_date <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
           AND coalesce(off_date, 'infinity') > TIMESTAMPTZ '2025-01-01 00:00:00+00') AS open_count,
       count(DISTINCT brand_id) AS brand_count,
       first(store_type_id ORDER BY of_type DESC, store_type_id) AS top_store_type_id,
       poi_count
FROM text_loads
LEFT JOIN (
    SELECT *, count(store_type_id) OVER (PARTITION BY grid_code, store_type_id) AS of_type
    FROM housed_stores
) USING (grid_code)
GROUP BY ALL
