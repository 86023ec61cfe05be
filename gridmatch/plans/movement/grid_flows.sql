SELECT previous_grid AS from_grid, grid_code AS to_grid, count(*) AS move_count,
       count(DISTINCT device_id) AS device_count, avg(seconds) AS mean_seconds
FROM track_steps WHERE previous_grid != grid_code AND seconds <= 1800
GROUP BY ALL
