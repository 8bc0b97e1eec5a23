SELECT *
FROM query_history
WHERE status IN ('QUEUED', 'RUNNING')
  AND query_start_time >= TIMESTAMPTZ '2026-10-18 00:00:00+00'
