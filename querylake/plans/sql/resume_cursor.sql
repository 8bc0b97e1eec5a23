SELECT coalesce(
         (SELECT min(query_start_time) FROM query_history
          WHERE status IN ('QUEUED', 'RUNNING')
            AND query_start_time >= TIMESTAMPTZ '2026-10-18 00:00:00+00'),
         (SELECT max(query_start_time) FROM query_history),
         TIMESTAMPTZ '2026-10-14 00:00:00+00') AS window_start,
       TIMESTAMPTZ '2026-10-21 12:00:00+00' AS window_end
