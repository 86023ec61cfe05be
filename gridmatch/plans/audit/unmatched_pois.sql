SELECT poi_id, address, district_code,
       CASE WHEN place IS NULL THEN 'invalid_location'
            WHEN place IN (
                SELECT place FROM place_relations WHERE layer = 'typed' AND relation = 'boundary')
            THEN 'on_boundary'
            ELSE 'outside' END AS reason
FROM poi_points ANTI JOIN poi_matches USING (poi_id)
