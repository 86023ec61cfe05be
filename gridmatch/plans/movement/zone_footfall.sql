SELECT zone_id, store_id, (event_time AT TIME ZONE 'UTC')::DATE AS day,
       count(*) AS point_count, count(DISTINCT device_id) AS device_count
FROM reading_points
JOIN containments USING (place)
JOIN trade_zones ON layer = 'zone' AND zone_id = id
WHERE event_time IS NOT NULL
GROUP BY ALL
