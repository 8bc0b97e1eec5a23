SELECT * EXCLUDE (fetch_id), fetch_id FROM history_feed
WHERE warehouse_id IN (SELECT unnest(warehouse_ids) FROM run_configs WHERE config_id = 7)
   OR (SELECT coalesce(len(warehouse_ids), 0) FROM run_configs WHERE config_id = 7) = 0
