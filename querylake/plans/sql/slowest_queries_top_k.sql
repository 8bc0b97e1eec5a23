SELECT warehouse_id, rank, query_id, duration, user_id
FROM (
  SELECT warehouse_id, query_id, duration, user_id,
         CAST(row_number() OVER (PARTITION BY warehouse_id
                                 ORDER BY duration DESC, query_id ASC NULLS LAST,
                                          query_start_time ASC) AS INTEGER) AS rank
  FROM query_history
  WHERE warehouse_id IS NOT NULL AND duration IS NOT NULL
) t
WHERE rank <= 10
