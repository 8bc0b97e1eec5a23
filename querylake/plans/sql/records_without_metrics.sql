SELECT query_id, status, query_text, query_start_time_ms, execution_end_time_ms,
       query_end_time_ms, user_id, user_name, spark_ui_url, warehouse_id, error_message,
       rows_produced, CAST(NULL AS MAP(VARCHAR, VARCHAR)) AS metrics, is_final, channel_used,
       duration, executed_as_user_id, executed_as_user_name, plans_state, statement_type,
       fetch_id
FROM history_feed
