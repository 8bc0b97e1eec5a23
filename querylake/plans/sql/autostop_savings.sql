WITH spans AS (
  SELECT warehouse_id, epoch_ms(query_start_time) AS s, epoch_ms(query_end_time) AS e
  FROM query_history WHERE warehouse_id IS NOT NULL AND epoch_ms(query_end_time) > epoch_ms(query_start_time)),
ordered AS (
  SELECT *, max(e) OVER (PARTITION BY warehouse_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until
  FROM spans)
SELECT warehouse_id, CAST(m AS INTEGER) AS stop_after_min,
       1 + count(*) FILTER (WHERE s - until >= m * 60000) AS starts,
       sum(greatest(e - greatest(s, coalesce(until, s)), 0)) + coalesce(sum(least(s - until, m * 60000)) FILTER (WHERE s > until), 0) + m * 60000 AS running_ms,
       sum(greatest(e - greatest(s, coalesce(until, s)), 0)) AS busy_ms
FROM ordered, (SELECT unnest([5, 10, 30, 60]) AS m)
GROUP BY warehouse_id, m
