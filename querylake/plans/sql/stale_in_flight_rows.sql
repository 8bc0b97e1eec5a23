WITH latest AS (
  SELECT query_id, status, is_final FROM (
    SELECT f.*, row_number() OVER (
      PARTITION BY f.query_id
      ORDER BY m.window_end_ms DESC, f.fetch_id DESC,
               CAST(coalesce(f.is_final, false) AS INTEGER) DESC,
               f.query_end_time_ms DESC NULLS LAST,
               CASE f.status WHEN 'RUNNING' THEN 2 WHEN 'QUEUED' THEN 1 ELSE 0 END DESC) AS rn
    FROM history_feed f JOIN fetches m USING (fetch_id)
    WHERE f.query_id IS NOT NULL AND m.landed_at <= TIMESTAMPTZ '2026-10-21 12:00:00+00') t
  WHERE rn = 1
)
SELECT s.query_id, s.query_start_time, s.status AS stored_status, l.status AS latest_status
FROM query_history s JOIN latest l USING (query_id)
WHERE s.status IN ('QUEUED', 'RUNNING')
  AND s.query_start_time < TIMESTAMPTZ '2026-10-18 00:00:00+00'
  AND l.is_final
