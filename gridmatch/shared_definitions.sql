-- Common table expressions for the SQL definitions of the queries (DuckDB).
-- They use nested loops and textbook formulas where the Spark jobs use cells and shortcuts.

-- Every location text that is two decimal numbers, whatever their range.
number_pairs AS (
    SELECT text,
           try_cast(split_part(text, ',', 1) AS DOUBLE) AS lat,
           try_cast(split_part(text, ',', 2) AS DOUBLE) AS lon
    FROM (
        SELECT location AS text FROM stores
        UNION SELECT location FROM store_updates
        UNION SELECT unnest([center, left_down, right_down, right_up, left_up]) FROM store_grids
        UNION SELECT unnest([center, left_down, right_down, right_up, left_up]) FROM grid_updates)
    WHERE regexp_full_match(text || ',', '( *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *,){2}')
),

valid_texts AS (
    SELECT text, {'lat': lat, 'lon': lon} AS place
    FROM number_pairs WHERE abs(lat) <= 90 AND abs(lon) <= 180
),

-- Points. `place` is the position, or null if it is invalid.
poi_copies AS (
    SELECT poi_id, address, district_code,
           if(abs(location.lat) <= 90 AND abs(location.lon) <= 180, location, NULL) AS place
    FROM pois
),

poi_points AS (
    SELECT DISTINCT * FROM poi_copies
),

store_points AS (
    SELECT stores.*, place FROM stores LEFT JOIN valid_texts ON text = location
),

reading_points AS (
    SELECT DISTINCT point_id, device_id, area_hash, event_time, received_time,
           if(abs(y) <= 90 AND abs(x) <= 180, {'lat': y, 'lon': x}, NULL) AS place
    FROM raw_points
),

-- Delivered lines with their fields `f`, and the records that they are.
split_lines AS (
    SELECT *, regexp_extract_all(
        line || ',', '(("[^"]*")+|[^",]+("[^",]*"[^",]*)*)?,') AS pieces
    FROM poi_lines WHERE line NOT IN ('', 'address,lat,lon,district_code')
),

judged_lines AS (
    SELECT *,
           [nullif(if(p[1] = '"', replace(p[2:-3], '""', '"'), p[:-2]), '') FOR p IN pieces] AS f,
           coalesce(
               len(f) = 4 AND array_to_string(pieces, '') = line || ','
               AND regexp_full_match(
                   f[2] || ',' || f[3] || ',', '( *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *,){2}')
               AND abs(try_cast(f[2] AS DOUBLE)) <= 90 AND abs(try_cast(f[3] AS DOUBLE)) <= 180
               AND (f[4] IS NULL
                    OR regexp_full_match(f[4], '[+-]?\d+') AND try_cast(f[4] AS INT) IS NOT NULL),
               false) AS accepted
    FROM split_lines
),

line_records AS (
    SELECT line_id, file_name, accepted, if(accepted, f[1], NULL) AS address,
           if(accepted, f[2], NULL)::DOUBLE AS lat, if(accepted, f[3], NULL)::DOUBLE AS lon,
           if(accepted, f[4], NULL)::INT AS district_code, if(accepted, NULL, line) AS raw_line
    FROM judged_lines
),

-- Shapes. `ring` is null if the shape is unusable, and `center` if it is invalid.
typed_shapes AS (
    SELECT DISTINCT grid_code, district_code,
           if(len([v FOR v IN corners IF abs(v.lat) <= 90 AND abs(v.lon) <= 180]) = 4, corners, NULL) AS ring,
           if(abs(center.lat) <= 90 AND abs(center.lon) <= 180, center, NULL) AS center
    FROM (SELECT *, [down_left, down_right, up_right, up_left] AS corners FROM poi_grids)
),

text_versions AS (
    SELECT grid_code, revision_id, valid_from, coalesce(retired, false) AS retired,
           if(list_count([a.place, b.place, c.place, d.place]) = 4,
              [a.place, b.place, c.place, d.place], NULL) AS ring,
           m.place AS center
    FROM (SELECT * FROM store_grids UNION BY NAME SELECT * FROM grid_updates) g
    LEFT JOIN valid_texts a ON a.text = left_down
    LEFT JOIN valid_texts b ON b.text = right_down
    LEFT JOIN valid_texts c ON c.text = right_up
    LEFT JOIN valid_texts d ON d.text = left_up
    LEFT JOIN valid_texts m ON m.text = g.center
),

text_shapes AS (
    SELECT grid_code, ring, center FROM text_versions WHERE revision_id IS NULL
),

-- All usable shapes. A grid is named by `code`, a revision or zone by `id`.
all_shapes AS (
    SELECT *, {'layer': layer, 'code': code, 'id': id} AS shape,
           list_min([v.lat FOR v IN ring]) AS min_lat, list_max([v.lat FOR v IN ring]) AS max_lat,
           list_min([v.lon FOR v IN ring]) AS min_lon, list_max([v.lon FOR v IN ring]) AS max_lon
    FROM (
        SELECT 'typed' AS layer, grid_code AS code, 0 AS id, ring FROM typed_shapes
        UNION ALL SELECT 'text', grid_code, 0, ring FROM text_shapes
        UNION ALL SELECT 'revision', grid_code, revision_id, ring FROM text_versions
                  WHERE revision_id IS NOT NULL AND NOT retired
        UNION ALL SELECT 'zone', '', zone_id, ring FROM trade_zones
                  WHERE len(ring) >= 3
                    AND len([v FOR v IN ring IF abs(v.lat) <= 90 AND abs(v.lon) <= 180]) = len(ring))
    WHERE ring IS NOT NULL
),

-- Each edge runs from a to b; `origin` is its ring's first vertex.
all_edges AS (
    SELECT shape, ring[1] AS origin, generate_subscripts(ring, 1) AS edge_no,
           unnest(ring) AS a, unnest(ring[2:] || [ring[1]]) AS b
    FROM all_shapes
),

-- Every position that a query may test against a shape.
probed_places AS (
    SELECT place FROM poi_copies
    UNION SELECT place FROM reading_points
    UNION SELECT {'lat': lat, 'lon': lon} FROM line_records WHERE accepted
    UNION SELECT center FROM typed_shapes
    UNION SELECT unnest([{'lat': lat, 'lon': lon}, {'lat': lon, 'lon': lat}]) FROM number_pairs
          WHERE text IN (SELECT location FROM stores UNION SELECT location FROM store_updates)
),

place_relations AS (
    SELECT place, shape.layer, shape.code, shape.id,
           CASE WHEN bool_or(turn = 0
                             AND place.lat BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)
                             AND place.lon BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon))
                THEN 'boundary'
                WHEN count_if((a.lat > place.lat) != (b.lat > place.lat)
                              AND (turn > 0) = (b.lat > a.lat)) % 2 = 1
                THEN 'inside'
                ELSE 'outside' END AS relation
    FROM (
        SELECT place, shape, a, b,
               (b.lon - a.lon) * (place.lat - a.lat) - (b.lat - a.lat) * (place.lon - a.lon) AS turn
        FROM probed_places
        JOIN all_shapes ON place.lat BETWEEN min_lat AND max_lat
                       AND place.lon BETWEEN min_lon AND max_lon
        JOIN all_edges USING (shape))
    GROUP BY place, shape
),

containments AS (
    SELECT place, layer, code, id FROM place_relations WHERE relation = 'inside'
),

typed_homes AS (
    SELECT place, min(code) AS grid_code FROM containments WHERE layer = 'typed' GROUP BY place
),

text_homes AS (
    SELECT place, min(code) AS grid_code FROM containments WHERE layer = 'text' GROUP BY place
),

poi_matches AS (
    SELECT poi_id, p.district_code, place, grid_code, g.district_code AS grid_district, center
    FROM poi_points p
    JOIN containments USING (place)
    JOIN typed_shapes g ON layer = 'typed' AND grid_code = code
),

housed_stores AS (
    SELECT * FROM store_points JOIN text_homes USING (place)
),

-- The usable grids of each layer with what they are home to.
typed_loads AS (
    SELECT grid_code, g.district_code, count(poi_id) AS poi_count
    FROM typed_shapes g LEFT JOIN (poi_points JOIN typed_homes USING (place)) USING (grid_code)
    WHERE ring IS NOT NULL GROUP BY ALL
),

text_loads AS (
    SELECT grid_code,
           (SELECT count(*) FROM housed_stores s WHERE s.grid_code = g.grid_code) AS store_count,
           (SELECT count(*) FROM poi_points JOIN text_homes h USING (place)
            WHERE h.grid_code = g.grid_code) AS poi_count
    FROM text_shapes g WHERE ring IS NOT NULL
),

-- Each usable grid with itself and with every grid of its layer that shares a corner.
neighbourhoods AS (
    SELECT DISTINCT e.shape.layer, e.shape.code AS grid_code, f.shape.code AS member
    FROM all_edges e JOIN all_edges f ON e.a = f.a AND e.shape.layer = f.shape.layer
    WHERE e.shape.layer IN ('typed', 'text')
),

shape_measures AS (
    SELECT shape, sum(weight) / 2 AS signed_area,
           {'lat': origin.lat + sum(weight * (y1 + y2)) / (3 * sum(weight)),
            'lon': origin.lon + sum(weight * (x1 + x2)) / (3 * sum(weight))} AS centroid
    FROM (
        SELECT shape, origin,
               a.lon - origin.lon AS x1, a.lat - origin.lat AS y1,
               b.lon - origin.lon AS x2, b.lat - origin.lat AS y2, x1 * y2 - x2 * y1 AS weight
        FROM all_edges)
    GROUP BY shape, origin HAVING sum(weight) != 0
),

proper_edges AS (
    SELECT shape, a, b, row_number() OVER (PARTITION BY shape ORDER BY edge_no) AS edge_no,
           count(*) OVER (PARTITION BY shape) AS edge_count
    FROM all_edges WHERE a != b
),

-- Shapes with an area in which only consecutive edges meet.
simple_shapes AS (
    SELECT * FROM all_shapes JOIN shape_measures USING (shape)
    WHERE shape NOT IN (
        SELECT e.shape FROM proper_edges e JOIN proper_edges f USING (shape)
        WHERE abs(e.edge_no - f.edge_no) BETWEEN 2 AND e.edge_count - 2
          AND greatest(e.a.lat, e.b.lat) >= least(f.a.lat, f.b.lat)
          AND greatest(e.a.lon, e.b.lon) >= least(f.a.lon, f.b.lon)
          AND sign((e.b.lon - e.a.lon) * (f.a.lat - e.a.lat) - (e.b.lat - e.a.lat) * (f.a.lon - e.a.lon))
            * sign((e.b.lon - e.a.lon) * (f.b.lat - e.a.lat) - (e.b.lat - e.a.lat) * (f.b.lon - e.a.lon)) <= 0
        GROUP BY e.shape, least(e.edge_no, f.edge_no), greatest(e.edge_no, f.edge_no)
        HAVING count(*) = 2)
),

-- The indexes of each position among the 2^30 geohash rows and columns. A first estimate is
-- corrected where rounding has carried it over a border.
place_indexes AS (
    SELECT place,
           y - (place.lat < y * (180 / 2 ** 30) - 90)::INT AS y,
           x - (place.lon < x * (360 / 2 ** 30) - 180)::INT AS x
    FROM (
        SELECT place,
               least(floor((place.lat + 90) / 180 * 2 ** 30), 2 ** 30 - 1)::BIGINT AS y,
               least(floor((place.lon + 180) / 360 * 2 ** 30), 2 ** 30 - 1)::BIGINT AS x
        FROM (
            SELECT place FROM probed_places
            UNION SELECT place FROM valid_texts
            UNION SELECT centroid FROM shape_measures)
        WHERE abs(place.lat) <= 90 AND abs(place.lon) <= 180)
),

place_hashes AS (
    SELECT place, array_to_string([
               '0123456789bcdefghjkmnpqrstuvwxyz'[1 + list_sum([bits[5 * i + j] << (5 - j) FOR j IN range(1, 6)])::INT]
               FOR i IN range(12)], '') AS hash
    FROM (
        SELECT place, flatten([[(x >> i) & 1, (y >> i) & 1] FOR i IN range(29, -1, -1)]) AS bits
        FROM place_indexes)
),

-- Each position's numbers as plain text.
place_texts AS (
    SELECT place, texts[1] || ',' || texts[2] AS lat_lon, texts[2] || ' ' || texts[1] AS lon_lat
    FROM (
        SELECT place, [rtrim(rtrim(v::VARCHAR::DECIMAL(38, 16)::VARCHAR, '0'), '.')
                       FOR v IN [place.lat, place.lon]] AS texts
        FROM (SELECT place FROM place_indexes UNION SELECT a FROM all_edges))
),

-- The corners of each usable grid as text, in ring order.
corner_texts AS (
    SELECT shape.layer, shape.code AS grid_code, list(lon_lat ORDER BY edge_no) AS corners
    FROM all_edges JOIN place_texts ON place = a
    WHERE shape.layer IN ('typed', 'text') GROUP BY shape
),

-- The report's columns for each position and each typed grid that contains it.
report_lines AS (
    SELECT c.place, grid_code, h.hash[:6] AS poi_geohash, m.hash[:6] AS center_geohash,
           'POINT (' || t.lon_lat || ')' AS poi_location,
           'POLYGON ((' || array_to_string([corners[4]] || corners, ', ') || '))' AS grid_location,
           u.lat_lon AS grid_center_location, district_code::VARCHAR AS grid_district
    FROM typed_shapes
    JOIN (SELECT * FROM corner_texts WHERE layer = 'typed') USING (grid_code)
    JOIN containments c ON c.layer = 'typed' AND c.code = grid_code
    JOIN place_hashes h ON h.place = c.place
    JOIN place_texts t ON t.place = c.place
    LEFT JOIN place_hashes m ON m.place = center
    LEFT JOIN place_texts u ON u.place = center
),

store_lookup AS (
    SELECT hash[:6] AS geohash, max(store_id) AS store_id, count(*) AS store_count
    FROM store_points JOIN place_hashes USING (place) GROUP BY ALL
),

grid_lookup AS (
    SELECT hash[:6] AS geohash, max(code) AS grid_code, count(*) AS grid_count
    FROM simple_shapes JOIN place_hashes ON place = centroid WHERE layer = 'text' GROUP BY ALL
),

-- One version per store and update time, with its home or the empty string.
store_versions AS (
    SELECT v.*, coalesce(grid_code, '') AS grid_code
    FROM (SELECT *, false AS deleted FROM stores UNION BY NAME SELECT * FROM store_updates) v
    LEFT JOIN valid_texts ON text = location
    LEFT JOIN text_homes USING (place)
    QUALIFY row_number() OVER (PARTITION BY store_id, update_time ORDER BY update_id DESC NULLS LAST) = 1
),

current_stores AS (
    SELECT * FROM store_versions
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY update_time DESC NULLS LAST) = 1
        AND NOT deleted
),

-- One version per text-form grid and moment, retirements included.
grid_periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY grid_code ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM (
        SELECT * FROM (SELECT *, false AS retired FROM store_grids UNION BY NAME SELECT * FROM grid_updates)
        QUALIFY row_number() OVER (PARTITION BY grid_code, valid_from ORDER BY revision_id DESC) = 1)
),

period_containments AS (
    SELECT place, grid_code, revision_id, valid_from, valid_to
    FROM grid_periods JOIN containments
      ON code = grid_code AND id = coalesce(revision_id, 0)
     AND layer = if(revision_id IS NULL, 'text', 'revision')
),

track_steps AS (
    SELECT point_id, device_id, event_time, place, grid_code,
           lag(place) OVER track AS previous_place,
           lag(grid_code) OVER track AS previous_grid,
           (epoch_us(event_time) - epoch_us(lag(event_time) OVER track)) / 1e6 AS seconds
    FROM reading_points LEFT JOIN text_homes USING (place)
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND place IS NOT NULL
    WINDOW track AS (PARTITION BY device_id ORDER BY event_time, point_id)
),

-- Each store with every store at most 500 metres away, itself included.
store_distances AS (
    SELECT s.store_id, o.store_id AS other_id,
           2 * 6371008.8 * asin(sqrt(least(1, sin(radians(o.place.lat - s.place.lat) / 2) ** 2
               + cos(radians(s.place.lat)) * cos(radians(o.place.lat))
               * sin(radians(o.place.lon - s.place.lon) / 2) ** 2))) AS metres
    FROM store_points s
    JOIN store_points o ON o.place.lat BETWEEN s.place.lat - 0.005 AND s.place.lat + 0.005
    WHERE metres <= 500
)
