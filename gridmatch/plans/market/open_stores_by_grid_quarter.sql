WITH quarters AS (
    SELECT first_day::DATE AS quarter_start, first_day AT TIME ZONE 'UTC' AS begins,
           (first_day + INTERVAL 3 MONTH) AT TIME ZONE 'UTC' AS ends
    FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2025-01-01', INTERVAL 3 MONTH) days(first_day)
)
SELECT grid_code, quarter_start,
       count(*) FILTER (on_date >= begins AND on_date < ends) AS opened,
       count(*) FILTER (off_date >= begins AND off_date < ends) AS closed,
       count(*) FILTER (on_date < ends AND (off_date IS NULL OR off_date >= ends)) AS open_at_end
FROM housed_stores, quarters
WHERE on_date IS NOT NULL AND (off_date IS NULL OR off_date >= on_date)
GROUP BY grid_code, quarter_start HAVING opened + closed + open_at_end > 0
