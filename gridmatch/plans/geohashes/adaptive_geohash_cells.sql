WITH cells AS (
    SELECT hash[:n] AS geohash, count(*) AS poi_count, poi_count > 200 AS overfull
    FROM poi_points JOIN place_hashes USING (place), range(1, 13) lengths(n)
    GROUP BY geohash
)
SELECT * FROM cells
WHERE (NOT overfull OR len(geohash) = 12)
  AND (len(geohash) = 1 OR geohash[:-2] IN (SELECT geohash FROM cells WHERE overfull))
