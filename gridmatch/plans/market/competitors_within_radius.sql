SELECT s.store_id, count(o.store_id) AS nearby_count,
       count(*) FILTER (o.brand_id = s.brand_id) AS same_brand_count,
       count(*) FILTER (o.store_type_id = s.store_type_id
                        AND (o.brand_id = s.brand_id) IS NOT TRUE) AS rival_count
FROM store_distances d
JOIN stores s USING (store_id)
LEFT JOIN stores o ON o.store_id = nullif(other_id, d.store_id)
GROUP BY s.store_id
