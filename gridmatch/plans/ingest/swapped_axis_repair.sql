SELECT store_id, location, n.lon AS lat, n.lat AS lon, grid_code
FROM stores
JOIN number_pairs n ON text = location
JOIN text_homes ON place = {'lat': n.lon, 'lon': n.lat}
WHERE store_id NOT IN (SELECT store_id FROM housed_stores)
