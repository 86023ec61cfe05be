SELECT DISTINCT ON (point_id) point_id, event_time, coalesce(c.grid_code, '') AS grid_code, revision_id
FROM reading_points p
LEFT JOIN period_containments c
  ON c.place = p.place
 AND event_time >= coalesce(valid_from, '-infinity') AND event_time < coalesce(valid_to, 'infinity')
ORDER BY c.grid_code
