SELECT DISTINCT * EXCLUDE (record_id, received_at) FROM access_log
