SELECT query_id, status, query_text,
       make_timestamp(query_start_time_ms * 1000) AS query_start_time,
       make_timestamp(execution_end_time_ms * 1000) AS execution_end_time,
       make_timestamp(query_end_time_ms * 1000) AS query_end_time,
       user_id, user_name, spark_ui_url, warehouse_id, error_message, rows_produced, metrics,
       is_final, channel_used, duration, executed_as_user_id, executed_as_user_name,
       plans_state, statement_type
FROM history_feed
