SELECT warehouse_id, make_timestamptz(query_end_time_ms // 3600000 * 3600000 * 1000) AS hour,
       count(DISTINCT query_id) AS ended,
       count(DISTINCT query_id) FILTER (WHERE upper(trim(status)) = 'FAILED') AS failed
FROM history_feed
WHERE is_final AND query_id IS NOT NULL AND warehouse_id IS NOT NULL AND query_end_time_ms IS NOT NULL
GROUP BY ALL
