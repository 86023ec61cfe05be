WITH RECURSIVE serves AS MATERIALIZED (
    SELECT g.district_code, g.grid_code, member, m.poi_count
    FROM typed_loads g
    JOIN neighbourhoods n ON layer = 'typed' AND n.grid_code = g.grid_code
    JOIN typed_loads m ON m.grid_code = member AND m.district_code = g.district_code
    WHERE m.poi_count > 0
),
picks(district_code, pick_no, grid_code, added_pois, served_pois, served) AS (
    SELECT DISTINCT district_code, 0, '', 0::BIGINT, 0::BIGINT, []::VARCHAR[] FROM serves
    UNION ALL
    SELECT district_code, pick_no + 1, s.grid_code, sum(poi_count)::BIGINT,
           served_pois + sum(poi_count)::BIGINT, served || list(member)
    FROM picks JOIN serves s USING (district_code)
    WHERE pick_no < 5 AND NOT list_contains(served, member)
    GROUP BY district_code, pick_no, served_pois, served, s.grid_code
    QUALIFY row_number() OVER (
        PARTITION BY district_code ORDER BY sum(poi_count) DESC, s.grid_code) = 1
)
SELECT * EXCLUDE (served) FROM picks WHERE pick_no > 0
