WITH sent AS (
    SELECT point_id,
           if(regexp_full_match(area_hash, ' *[0-9b-hjkmnp-zB-HJKMNP-Z]{1,12} *'),
              lower(trim(area_hash)), NULL) AS geohash
    FROM reading_points WHERE area_hash IS NOT NULL
),
halvings AS (
    SELECT geohash, n % 2 = 1 AS is_lat, 0.5 ** (n // 2 + 1) AS share,
           ((strpos('0123456789bcdefghjkmnpqrstuvwxyz', geohash[n // 5 + 1]) - 1) >> (4 - n % 5))
               & 1 AS is_upper
    FROM (SELECT DISTINCT geohash, unnest(range(5 * len(geohash))) AS n FROM sent)
),
bounds AS (
    SELECT geohash,
           180 * sum(is_upper * share) FILTER (is_lat) - 90 AS min_lat,
           min_lat + 180 * min(share) FILTER (is_lat) AS max_lat,
           360 * sum(is_upper * share) FILTER (NOT is_lat) - 180 AS min_lon,
           min_lon + 360 * min(share) FILTER (NOT is_lat) AS max_lon
    FROM halvings GROUP BY geohash
)
SELECT *, (min_lat + max_lat) / 2 AS cell_lat, (min_lon + max_lon) / 2 AS cell_lon
FROM sent LEFT JOIN bounds USING (geohash)
