SELECT district_code, ((n - 1) // 1000)::INT AS page,
       list(poi_id ORDER BY poi_id) AS poi_ids, count(*)::INT AS poi_count
FROM (SELECT *, row_number() OVER (PARTITION BY district_code ORDER BY poi_id) AS n FROM poi_points)
GROUP BY ALL
