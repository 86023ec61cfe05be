SELECT * EXCLUDE (deleted, update_id, received_time) FROM current_stores
