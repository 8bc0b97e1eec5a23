SELECT query_id, status,
       epoch_ms(TIMESTAMPTZ '2026-10-21 12:00:00+00') - epoch_ms(query_start_time) AS age_ms,
       coalesce(status IN ('QUEUED', 'RUNNING')
                AND query_start_time >= TIMESTAMPTZ '2026-10-18 00:00:00+00', false) AS refreshable
FROM query_history
WHERE upper(trim(status)) IN ('QUEUED', 'RUNNING') AND query_start_time IS NOT NULL
