SELECT window_no, point_id, device_id, place.lon AS x, place.lat AS y, event_time
FROM reading_points, (
    VALUES (1, 23.22e0, 23.23e0, 152.14e0, 152.15e0, '2025-03-03', '2025-03-17'),
           (2, -0.005e0, 0.005e0, -135.005e0, -134.995e0, '2025-03-08', '2025-03-10'),
           (3, -90, 90, 150, -135, '2025-03-12 06:00:00', '2025-03-12 18:00:00')
) windows(window_no, south, north, west, east, since, until)
WHERE y BETWEEN south AND north
  AND if(west > east, x >= west OR x <= east, x BETWEEN west AND east)
  AND event_time >= since::TIMESTAMPTZ AND event_time < until::TIMESTAMPTZ
