-- The history table after a repair at 2026-10-21 12:00 UTC: one row per query, unfinished ones
-- with the final record that has landed.  Columns tell how full a row is among tied ones.
WITH landed AS (
  SELECT f.*, row_number() OVER (
           PARTITION BY f.query_id
           ORDER BY m.window_end_ms DESC, f.fetch_id DESC,
                    CAST(coalesce(f.is_final, false) AS INTEGER) DESC,
                    f.query_end_time_ms DESC NULLS LAST,
                    CASE f.status WHEN 'RUNNING' THEN 2 WHEN 'QUEUED' THEN 1 ELSE 0 END DESC,
                    len(list_filter([f.user_name, f.warehouse_id, f.error_message, f.statement_type,
                                     f.executed_as_user_name, f.plans_state, f.spark_ui_url, f.query_text,
                                     CAST(f.metrics AS VARCHAR), CAST(f.channel_used AS VARCHAR),
                                     CAST(f.rows_produced AS VARCHAR), CAST(f.duration AS VARCHAR)],
                                    lambda x: x IS NOT NULL)) DESC) AS place
  FROM history_feed f JOIN fetches m USING (fetch_id)
  WHERE f.query_id IS NOT NULL AND m.landed_at <= TIMESTAMPTZ '2026-10-21 12:00:00+00'
),
final AS (SELECT * FROM landed WHERE place = 1 AND is_final AND query_start_time_ms IS NOT NULL),
preferred AS (
  SELECT * EXCLUDE (place) FROM (
    SELECT *, row_number() OVER (
             PARTITION BY query_id
             ORDER BY CAST(coalesce(is_final, false) AS INTEGER) DESC, query_end_time DESC NULLS LAST,
                      CAST(coalesce(status = 'RUNNING', false) AS INTEGER) DESC,
                      query_start_date DESC NULLS LAST,
                      len(list_filter([user_name, warehouse_id, error_message, statement_type, team,
                                       executed_as_user_name, plans_state, spark_ui_url, query_text,
                                       CAST(metrics AS VARCHAR), CAST(channel_used AS VARCHAR),
                                       CAST(rows_produced AS VARCHAR), CAST(duration AS VARCHAR)],
                                      lambda x: x IS NOT NULL)) DESC) AS place
    FROM query_history WHERE query_id IS NOT NULL)
  WHERE place = 1
)
SELECT * FROM query_history WHERE query_id IS NULL
UNION ALL
SELECT p.* FROM preferred p
WHERE coalesce(p.is_final, false) OR p.query_id NOT IN (SELECT query_id FROM final)
UNION ALL
SELECT f.query_id, f.status, f.query_text, make_timestamptz(f.query_start_time_ms * 1000),
       make_timestamptz(f.execution_end_time_ms * 1000), make_timestamptz(f.query_end_time_ms * 1000),
       f.user_id, f.user_name, f.spark_ui_url, f.warehouse_id, f.error_message, f.rows_produced, f.metrics,
       f.is_final, f.channel_used, f.duration, f.executed_as_user_id, f.executed_as_user_name,
       f.plans_state, f.statement_type, p.team,
       CAST(make_timestamp(f.query_start_time_ms * 1000) AS DATE)
FROM preferred p JOIN final f USING (query_id)
WHERE NOT coalesce(p.is_final, false)
