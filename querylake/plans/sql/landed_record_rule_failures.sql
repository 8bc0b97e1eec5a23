SELECT query_id, fetch_id, query_start_time_ms, rule
FROM (
  SELECT f.query_id, f.fetch_id, f.query_start_time_ms,
         unnest(list_filter([
           CASE WHEN f.query_id IS NULL THEN 'null_query_id' END,
           CASE WHEN f.query_start_time_ms IS NULL THEN 'null_start' END,
           CASE WHEN m.fetch_id IS NULL THEN 'unknown_fetch' END,
           CASE WHEN m.fetch_id IS NOT NULL AND f.query_start_time_ms IS NOT NULL
                     AND NOT (f.query_start_time_ms >= m.window_start_ms
                              AND f.query_start_time_ms < m.window_end_ms)
                THEN 'outside_window' END,
           CASE WHEN f.status IS NULL
                     OR f.status NOT IN ('QUEUED', 'RUNNING', 'CANCELED', 'FAILED', 'FINISHED')
                THEN 'bad_status' END,
           CASE WHEN f.query_end_time_ms < f.query_start_time_ms THEN 'end_before_start' END
         ], lambda x: x IS NOT NULL)) AS rule
  FROM history_feed f LEFT JOIN fetches m USING (fetch_id)
) t
