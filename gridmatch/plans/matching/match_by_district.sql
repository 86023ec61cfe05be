SELECT poi_id, address, place.lat, place.lon, p.district_code, g.grid_code
FROM poi_copies p
JOIN containments USING (place)
JOIN poi_grids g ON layer = 'typed' AND g.grid_code = code AND g.district_code = p.district_code
