WITH seen AS (
  SELECT f.*, m.window_end_ms AS seen_ms,
         min(CASE WHEN status IN ('FINISHED', 'FAILED', 'CANCELED') THEN m.window_end_ms END) OVER (PARTITION BY query_id) AS ended_ms
  FROM history_feed f JOIN (SELECT DISTINCT fetch_id, window_end_ms FROM fetches) m USING (fetch_id)
  WHERE query_id IS NOT NULL)
SELECT query_id,
       min(seen_ms) FILTER (WHERE status IN ('QUEUED', 'RUNNING') AND seen_ms - query_start_time_ms >= 3600000
                            AND (ended_ms IS NULL OR seen_ms < ended_ms)) AS alert_ms,
       min(user_id) AS user_id, min(warehouse_id) AS warehouse_id, min(ended_ms) AS ended_ms
FROM seen GROUP BY query_id HAVING alert_ms IS NOT NULL
