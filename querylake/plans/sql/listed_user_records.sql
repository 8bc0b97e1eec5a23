SELECT * EXCLUDE (fetch_id), fetch_id FROM history_feed
WHERE user_id IN (SELECT unnest(user_ids) FROM run_configs WHERE config_id = 6)
   OR (SELECT coalesce(len(user_ids), 0) FROM run_configs WHERE config_id = 6) = 0
