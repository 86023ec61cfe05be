SELECT geohash, stores.*, store_count FROM store_lookup JOIN stores USING (store_id)
