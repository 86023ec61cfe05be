SELECT geohash, grid_code, grid_count FROM grid_lookup
