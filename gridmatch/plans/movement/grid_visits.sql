SELECT device_id, visit_no, grid_code,
       min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS point_count
FROM (
    SELECT *, count(*) FILTER (previous_grid IS DISTINCT FROM grid_code OR seconds > 1800)
                  OVER (PARTITION BY device_id ORDER BY event_time, point_id) AS visit_no
    FROM track_steps WHERE grid_code IS NOT NULL)
GROUP BY ALL
