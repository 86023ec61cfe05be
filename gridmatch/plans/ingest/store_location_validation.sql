SELECT store_id, location, place.lat, place.lon,
       CASE WHEN trim(coalesce(location, ''), ' ') = '' THEN 'missing'
            WHEN len(string_split(location, ',')) != 2 THEN 'field_count'
            WHEN location NOT IN (SELECT text FROM number_pairs) THEN 'not_number'
            WHEN place IS NULL THEN 'out_of_range' END AS problem
FROM store_points
