-- The history table after every landed Parquet record has been streamed in: each stored
-- key with a dated feed record takes that key's latest such record (team kept), new keys
-- and NULL-key records are added, records without a start are dropped.
WITH landed AS (
  SELECT f.*, m.window_end_ms FROM history_feed f JOIN fetches m USING (fetch_id)
  WHERE f.query_start_time_ms IS NOT NULL
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY query_id
      ORDER BY window_end_ms DESC, fetch_id DESC, CAST(coalesce(is_final, false) AS INTEGER) DESC,
               query_end_time_ms DESC NULLS LAST,
               CASE status WHEN 'RUNNING' THEN 2 WHEN 'QUEUED' THEN 1 ELSE 0 END DESC,
               (CAST(query_id IS NOT NULL AS INTEGER) + CAST(status IS NOT NULL AS INTEGER) + CAST(query_text IS NOT NULL AS INTEGER) + CAST(query_start_time_ms IS NOT NULL AS INTEGER) + CAST(execution_end_time_ms IS NOT NULL AS INTEGER) + CAST(query_end_time_ms IS NOT NULL AS INTEGER) + CAST(user_id IS NOT NULL AS INTEGER) + CAST(user_name IS NOT NULL AS INTEGER) + CAST(spark_ui_url IS NOT NULL AS INTEGER) + CAST(warehouse_id IS NOT NULL AS INTEGER) + CAST(error_message IS NOT NULL AS INTEGER) + CAST(rows_produced IS NOT NULL AS INTEGER) + CAST(metrics IS NOT NULL AS INTEGER) + CAST(is_final IS NOT NULL AS INTEGER) + CAST(channel_used IS NOT NULL AS INTEGER) + CAST(duration IS NOT NULL AS INTEGER) + CAST(executed_as_user_id IS NOT NULL AS INTEGER) + CAST(executed_as_user_name IS NOT NULL AS INTEGER) + CAST(plans_state IS NOT NULL AS INTEGER) + CAST(statement_type IS NOT NULL AS INTEGER)) DESC) AS rn
    FROM landed WHERE query_id IS NOT NULL) t
  WHERE rn = 1
  UNION ALL
  SELECT * FROM landed WHERE query_id IS NULL
),
shaped AS (
  SELECT query_id, status, query_text,
         make_timestamptz(query_start_time_ms * 1000) AS query_start_time,
         make_timestamptz(execution_end_time_ms * 1000) AS execution_end_time,
         make_timestamptz(query_end_time_ms * 1000) AS query_end_time,
         user_id, user_name, spark_ui_url, warehouse_id, error_message, rows_produced, metrics,
         is_final, channel_used, duration, executed_as_user_id, executed_as_user_name,
         plans_state, statement_type,
         CAST(make_timestamp(query_start_time_ms * 1000) AS DATE) AS query_start_date
  FROM latest
)
SELECT s.* FROM query_history s
WHERE NOT coalesce(s.query_id IN (SELECT query_id FROM shaped WHERE query_id IS NOT NULL), false)
UNION ALL
SELECT b.query_id, b.status, b.query_text, b.query_start_time, b.execution_end_time, b.query_end_time, b.user_id, b.user_name, b.spark_ui_url, b.warehouse_id, b.error_message, b.rows_produced, b.metrics, b.is_final, b.channel_used, b.duration, b.executed_as_user_id, b.executed_as_user_name, b.plans_state, b.statement_type, s.team, b.query_start_date
FROM query_history s JOIN shaped b ON s.query_id = b.query_id
UNION ALL
SELECT b.query_id, b.status, b.query_text, b.query_start_time, b.execution_end_time, b.query_end_time, b.user_id, b.user_name, b.spark_ui_url, b.warehouse_id, b.error_message, b.rows_produced, b.metrics, b.is_final, b.channel_used, b.duration, b.executed_as_user_id, b.executed_as_user_name, b.plans_state, b.statement_type, CAST(NULL AS VARCHAR) AS team, b.query_start_date
FROM shaped b
WHERE NOT EXISTS (SELECT 1 FROM query_history s WHERE s.query_id = b.query_id)
