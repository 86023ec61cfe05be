SELECT zone_id, store_id, count(poi_id) AS poi_count,
       count(poi_id) FILTER (zone_count = 1) AS exclusive_count
FROM trade_zones
LEFT JOIN (
    SELECT id AS zone_id, poi_id, count(*) OVER (PARTITION BY poi_id) AS zone_count
    FROM poi_points JOIN containments USING (place) WHERE layer = 'zone'
) USING (zone_id)
GROUP BY ALL
