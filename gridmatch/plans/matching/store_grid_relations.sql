SELECT store_id, code AS grid_code, relation
FROM store_points JOIN place_relations USING (place)
WHERE layer = 'text'
