SELECT query_id, fetch_id,
       make_timestamptz(query_start_time_ms * 1000) AS query_start_time,
       make_timestamptz(execution_end_time_ms * 1000) AS execution_end_time,
       make_timestamptz(query_end_time_ms * 1000) AS query_end_time
FROM history_feed
