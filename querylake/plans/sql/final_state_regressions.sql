WITH landed AS (
  SELECT f.query_id, f.fetch_id, f.status, f.is_final, m.window_end_ms
  FROM history_feed f JOIN fetches m USING (fetch_id)
  WHERE f.query_id IS NOT NULL
),
first_final AS (
  SELECT query_id, min(window_end_ms) AS final_end,
         arg_min(fetch_id, (window_end_ms, fetch_id)) AS final_fetch_id
  FROM landed WHERE is_final GROUP BY query_id
),
non_final AS (
  SELECT query_id, fetch_id, window_end_ms,
         CASE WHEN count(DISTINCT status) <= 1 THEN min(status)
              WHEN bool_or(status = 'RUNNING') THEN 'RUNNING' ELSE 'QUEUED' END AS status
  FROM landed WHERE NOT coalesce(is_final, false)
  GROUP BY query_id, fetch_id, window_end_ms
)
SELECT n.query_id, n.fetch_id, n.status, ff.final_fetch_id
FROM non_final n JOIN first_final ff USING (query_id)
WHERE ff.final_end < n.window_end_ms
