SELECT grid_code, store_count,
       (t - m * k) / nullif(s * sqrt(k * (n - k) / nullif(n - 1, 0)), 0) AS z_score,
       coalesce(z_score >= 1.96, false) AS is_hot
FROM text_loads
JOIN (
    SELECT h.grid_code, count(*) AS k, sum(store_count) AS t
    FROM neighbourhoods h JOIN text_loads l ON layer = 'text' AND l.grid_code = member
    GROUP BY h.grid_code
) USING (grid_code),
(SELECT count(*) AS n, avg(store_count) AS m, stddev_pop(store_count) AS s FROM text_loads)
