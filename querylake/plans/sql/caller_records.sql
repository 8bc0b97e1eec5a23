SELECT * EXCLUDE (fetch_id), fetch_id FROM history_feed
WHERE user_id = (SELECT current_user_id FROM run_configs WHERE config_id = 8)
