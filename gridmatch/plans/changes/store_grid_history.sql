WITH changes AS (
    SELECT store_id, update_time, if(deleted, NULL, grid_code) AS home FROM store_versions
    QUALIFY home IS DISTINCT FROM
            lag(home) OVER (PARTITION BY store_id ORDER BY update_time NULLS FIRST)
)
SELECT store_id, (count(home) OVER in_time)::INT AS period, home AS grid_code,
       update_time AS valid_from, lead(update_time) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY store_id ORDER BY update_time NULLS FIRST)
QUALIFY home IS NOT NULL
