SELECT workspace_id, reach AS gap_start_ms, window_start_ms AS gap_end_ms
FROM (
  SELECT workspace_id, window_start_ms,
         max(window_end_ms) OVER (PARTITION BY workspace_id ORDER BY window_start_ms, window_end_ms
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM fetches
  WHERE (user_ids IS NULL OR len(user_ids) = 0) AND (warehouse_ids IS NULL OR len(warehouse_ids) = 0)
) t
WHERE reach IS NOT NULL AND window_start_ms > reach
