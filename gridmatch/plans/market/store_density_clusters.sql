WITH RECURSIVE near AS MATERIALIZED (SELECT * FROM store_distances WHERE metres <= 100),
cores AS (SELECT store_id FROM near GROUP BY store_id HAVING count(*) >= 8),
links AS MATERIALIZED (SELECT * FROM near WHERE other_id IN (SELECT store_id FROM cores)),
reached(origin, store_id) AS (
    SELECT store_id, store_id FROM links SEMI JOIN cores USING (store_id)
    GROUP BY store_id HAVING store_id = min(other_id)
    UNION
    SELECT origin, other_id FROM reached JOIN links USING (store_id) WHERE other_id > origin
)
SELECT near.store_id,
       CASE WHEN count(*) >= 8 THEN 'core' WHEN count(origin) > 0 THEN 'border' ELSE 'noise' END AS role,
       min(origin) AS cluster_id
FROM near
LEFT JOIN (SELECT store_id, min(origin) AS origin FROM reached GROUP BY ALL) c ON c.store_id = other_id
GROUP BY near.store_id
