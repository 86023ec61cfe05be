WITH RECURSIVE spellings AS (
    SELECT store_id, nullif(regexp_replace(trim(lower(name), ' '), ' +', ' ', 'g'), '') AS spelling
    FROM stores
),
links AS MATERIALIZED (
    SELECT d.store_id, other_id
    FROM store_distances d
    JOIN spellings a ON a.store_id = d.store_id
    JOIN spellings b ON b.store_id = other_id
    WHERE metres <= 50 AND a.spelling = b.spelling
),
reached(origin, store_id) AS (
    SELECT store_id, store_id FROM stores
    UNION
    SELECT origin, other_id FROM reached JOIN links USING (store_id) WHERE other_id > origin
)
SELECT store_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY store_id
