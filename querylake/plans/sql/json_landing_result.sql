-- The history table after the JSON landing ingest.  Reads a view json_records of typed
-- lines (the 20 feed fields, fetch_id, line_no) that parsed and carry a start time.
WITH landed AS (
  SELECT r.*, m.window_end_ms FROM json_records r JOIN fetches m USING (fetch_id)
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY query_id
      ORDER BY window_end_ms DESC, fetch_id DESC, CAST(coalesce(is_final, false) AS INTEGER) DESC,
               query_end_time_ms DESC NULLS LAST,
               CASE status WHEN 'RUNNING' THEN 2 WHEN 'QUEUED' THEN 1 ELSE 0 END DESC,
               line_no DESC) AS rn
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
),
win AS (SELECT min(query_start_date) AS floor_day FROM shaped)
SELECT s.* FROM query_history s, win
WHERE NOT coalesce(s.query_start_date >= win.floor_day
                   AND s.query_id IN (SELECT query_id FROM shaped WHERE query_id IS NOT NULL),
                   false)
UNION ALL
SELECT b.query_id, b.status, b.query_text, b.query_start_time, b.execution_end_time,
       b.query_end_time, b.user_id, b.user_name, b.spark_ui_url, b.warehouse_id,
       b.error_message, b.rows_produced, b.metrics, b.is_final, b.channel_used, b.duration,
       b.executed_as_user_id, b.executed_as_user_name, b.plans_state, b.statement_type,
       s.team, b.query_start_date
FROM query_history s JOIN shaped b ON s.query_id = b.query_id, win
WHERE s.query_start_date >= win.floor_day
UNION ALL
SELECT b.query_id, b.status, b.query_text, b.query_start_time, b.execution_end_time,
       b.query_end_time, b.user_id, b.user_name, b.spark_ui_url, b.warehouse_id,
       b.error_message, b.rows_produced, b.metrics, b.is_final, b.channel_used, b.duration,
       b.executed_as_user_id, b.executed_as_user_name, b.plans_state, b.statement_type,
       CAST(NULL AS VARCHAR) AS team, b.query_start_date
FROM shaped b, win
WHERE NOT EXISTS (SELECT 1 FROM query_history s
                  WHERE s.query_id = b.query_id AND s.query_start_date >= win.floor_day)
