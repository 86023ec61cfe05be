WITH poi_hashes AS (SELECT hash FROM poi_points JOIN place_hashes USING (place)),
center_hashes AS (
    SELECT hash FROM typed_shapes JOIN place_hashes ON place = center WHERE ring IS NOT NULL
),
match_hashes AS (
    SELECT poi_id, p.hash AS poi_hash, c.hash AS center_hash
    FROM poi_matches m
    JOIN place_hashes p ON p.place = m.place
    JOIN place_hashes c ON c.place = center
),
counts AS (
    SELECT n::INT AS geohash_length,
           (SELECT coalesce(sum(p.size * c.size), 0)::BIGINT
            FROM (SELECT hash[:n] AS cell, count(*) AS size FROM poi_hashes GROUP BY cell) p
            JOIN (SELECT hash[:n] AS cell, count(*) AS size FROM center_hashes GROUP BY cell) c
            USING (cell)) AS candidate_pairs,
           (SELECT count(DISTINCT poi_id) FROM match_hashes
            WHERE poi_hash[:n] = center_hash[:n]) AS found_pois,
           (SELECT count(DISTINCT poi_id) FROM poi_matches) AS contained_pois
    FROM range(1, 13) lengths(n)
)
SELECT *, found_pois / nullif(contained_pois, 0) AS recall FROM counts
