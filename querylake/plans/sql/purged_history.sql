WITH erased AS (SELECT DISTINCT unnest(user_ids) AS id FROM run_configs WHERE config_id = 6)
SELECT h.* FROM query_history h
WHERE NOT coalesce(query_start_time < TIMESTAMPTZ '2026-10-07 00:00:00+00', false)
  AND NOT EXISTS (SELECT 1 FROM erased WHERE id = h.user_id OR id = h.executed_as_user_id)
