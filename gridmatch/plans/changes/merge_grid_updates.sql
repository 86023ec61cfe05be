SELECT grid_code,
       row_number() OVER (PARTITION BY grid_code ORDER BY valid_from NULLS FIRST)::INT AS version,
       revision_id, valid_from, valid_to, center, left_down, right_down, right_up, left_up
FROM grid_periods WHERE NOT retired
