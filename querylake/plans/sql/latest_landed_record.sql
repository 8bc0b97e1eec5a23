SELECT query_id, status, query_text, query_start_time_ms, execution_end_time_ms,
       query_end_time_ms, user_id, user_name, spark_ui_url, warehouse_id, error_message,
       rows_produced, metrics, is_final, channel_used, duration, executed_as_user_id,
       executed_as_user_name, plans_state, statement_type, fetch_id
FROM (
  SELECT f.*, m.window_end_ms,
         row_number() OVER (
           PARTITION BY f.query_id
           ORDER BY m.window_end_ms DESC, f.fetch_id DESC,
                    CAST(coalesce(f.is_final, false) AS INTEGER) DESC,
                    f.query_end_time_ms DESC NULLS LAST,
                    CASE f.status WHEN 'RUNNING' THEN 2 WHEN 'QUEUED' THEN 1 ELSE 0 END DESC,
               (CAST(f.query_id IS NOT NULL AS INTEGER) + CAST(f.status IS NOT NULL AS INTEGER) + CAST(f.query_text IS NOT NULL AS INTEGER) + CAST(f.query_start_time_ms IS NOT NULL AS INTEGER) + CAST(f.execution_end_time_ms IS NOT NULL AS INTEGER) + CAST(f.query_end_time_ms IS NOT NULL AS INTEGER) + CAST(f.user_id IS NOT NULL AS INTEGER) + CAST(f.user_name IS NOT NULL AS INTEGER) + CAST(f.spark_ui_url IS NOT NULL AS INTEGER) + CAST(f.warehouse_id IS NOT NULL AS INTEGER) + CAST(f.error_message IS NOT NULL AS INTEGER) + CAST(f.rows_produced IS NOT NULL AS INTEGER) + CAST(f.metrics IS NOT NULL AS INTEGER) + CAST(f.is_final IS NOT NULL AS INTEGER) + CAST(f.channel_used IS NOT NULL AS INTEGER) + CAST(f.duration IS NOT NULL AS INTEGER) + CAST(f.executed_as_user_id IS NOT NULL AS INTEGER) + CAST(f.executed_as_user_name IS NOT NULL AS INTEGER) + CAST(f.plans_state IS NOT NULL AS INTEGER) + CAST(f.statement_type IS NOT NULL AS INTEGER)) DESC) AS rn
  FROM history_feed f JOIN fetches m USING (fetch_id)
  WHERE f.query_id IS NOT NULL AND m.landed_at <= TIMESTAMPTZ '2026-10-31 00:00:00+00'
) t
WHERE rn = 1
