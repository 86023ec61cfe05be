SELECT poi_geohash, address AS poi_address, poi_location,
       grid_location, grid_center_location, grid_district
FROM poi_copies
JOIN (
    SELECT DISTINCT ON (place) * FROM report_lines
    WHERE center_geohash = poi_geohash ORDER BY grid_code
) USING (place)
