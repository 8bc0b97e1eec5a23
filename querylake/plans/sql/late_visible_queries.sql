WITH q AS (
  SELECT f.query_id,
         min(f.query_start_time_ms) AS start_ms,
         arg_min(f.fetch_id, (m.window_end_ms, f.fetch_id)) AS first_fetch_id,
         min(m.window_end_ms) AS first_end,
         arg_min(m.workspace_id, (m.window_end_ms, f.fetch_id)) AS workspace_id
  FROM history_feed f JOIN fetches m USING (fetch_id)
  WHERE f.query_id IS NOT NULL
  GROUP BY f.query_id
),
cover AS (
  SELECT * FROM fetches
  WHERE (user_ids IS NULL OR len(user_ids) = 0) AND (warehouse_ids IS NULL OR len(warehouse_ids) = 0)
)
SELECT q.query_id, q.start_ms, q.first_fetch_id, count(*) AS missed
FROM q JOIN cover c ON c.workspace_id = q.workspace_id
WHERE q.start_ms IS NOT NULL AND c.window_end_ms < q.first_end
  AND c.window_start_ms <= q.start_ms AND q.start_ms < c.window_end_ms
GROUP BY 1, 2, 3
