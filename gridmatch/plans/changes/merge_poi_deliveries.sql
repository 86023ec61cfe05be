WITH RECURSIVE places AS (
    SELECT *, coalesce(regexp_replace(trim(lower(address), ' '), ' +', ' ', 'g'), '') AS spelling
    FROM (
        SELECT line_id, address, {'lat': lat, 'lon': lon} AS place FROM line_records WHERE accepted
        UNION ALL BY NAME SELECT poi_id, address, place FROM poi_points WHERE place IS NOT NULL)
),
links AS MATERIALIZED (
    SELECT a.line_id, a.place, b.line_id AS other_id, b.poi_id
    FROM places a JOIN places b USING (spelling)
    WHERE a.line_id IS NOT NULL AND if(
        spelling = '',
        a.place = b.place,
        2 * 6371008.8 * asin(sqrt(least(1, sin(radians(b.place.lat - a.place.lat) / 2) ** 2
            + cos(radians(a.place.lat)) * cos(radians(b.place.lat))
            * sin(radians(b.place.lon - a.place.lon) / 2) ** 2))) <= 50)
),
lines AS (SELECT line_id, place, min(poi_id) AS known_poi_id FROM links GROUP BY ALL),
reached(origin, line_id) AS (
    SELECT line_id, line_id FROM lines WHERE known_poi_id IS NULL
    UNION
    SELECT origin, other_id FROM reached JOIN links USING (line_id)
    WHERE other_id > origin AND other_id IN (SELECT line_id FROM lines WHERE known_poi_id IS NULL)
)
SELECT line_id,
       CASE WHEN known_poi_id IS NOT NULL THEN 'known'
            WHEN min(origin) = line_id THEN 'added' ELSE 'repeat' END AS outcome,
       known_poi_id, min(origin) AS first_line_id, coalesce(grid_code, '') AS grid_code
FROM lines LEFT JOIN reached USING (line_id) LEFT JOIN typed_homes USING (place)
GROUP BY line_id, known_poi_id, grid_code
