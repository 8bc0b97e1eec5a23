WITH ranked AS (
  SELECT DISTINCT f.query_id, f.status, t.window_end_ms AS seen_ms,
         row_number() OVER (PARTITION BY f.query_id, t.window_end_ms ORDER BY f.fetch_id DESC, coalesce(f.is_final, false) DESC,
           f.query_end_time_ms DESC NULLS LAST, CASE f.status WHEN 'RUNNING' THEN 2 WHEN 'QUEUED' THEN 1 ELSE 0 END DESC,
           len(list_filter([f.status IS NULL, f.query_text IS NULL, f.query_start_time_ms IS NULL, f.execution_end_time_ms IS NULL,
             f.query_end_time_ms IS NULL, f.user_id IS NULL, f.user_name IS NULL, f.spark_ui_url IS NULL, f.warehouse_id IS NULL,
             f.error_message IS NULL, f.rows_produced IS NULL, f.metrics IS NULL, f.is_final IS NULL, f.channel_used IS NULL,
             f.duration IS NULL, f.executed_as_user_id IS NULL, f.executed_as_user_name IS NULL, f.plans_state IS NULL,
             f.statement_type IS NULL], lambda x: x)), f.status NULLS LAST) AS n
  FROM history_feed f JOIN fetches t ON f.fetch_id = t.fetch_id WHERE f.query_id IS NOT NULL),
changes AS (
  SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS begins
  FROM ranked WHERE n = 1 WINDOW w AS (PARTITION BY query_id ORDER BY seen_ms))
SELECT query_id, status, seen_ms AS seen_from_ms, lead(seen_ms) OVER (PARTITION BY query_id ORDER BY seen_ms) AS seen_to_ms
FROM changes WHERE begins
