SELECT n.grid_code,
       coalesce(list(member ORDER BY member) FILTER (member != n.grid_code), []) AS neighbour_codes,
       sum(store_count)::BIGINT AS nearby_stores, sum(poi_count)::BIGINT AS nearby_pois,
       nearby_pois / nullif(nearby_stores, 0) AS pois_per_store
FROM neighbourhoods n JOIN text_loads m ON layer = 'text' AND m.grid_code = member
GROUP BY n.grid_code
