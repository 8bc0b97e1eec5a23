-- Brute force: at each instant where some span starts (clipped to its day), count the
-- spans of that warehouse containing it; the day's peak is the largest count.
WITH spans AS (
  SELECT warehouse_id, epoch_ms(query_start_time) AS s, epoch_ms(query_end_time) AS e
  FROM query_history
  WHERE warehouse_id IS NOT NULL AND query_start_time IS NOT NULL AND query_end_time IS NOT NULL
    AND query_start_time < query_end_time
),
days AS (
  SELECT warehouse_id, s, e, unnest(range(s // 86400000, (e - 1) // 86400000 + 1)) AS d FROM spans
),
probes AS (
  SELECT DISTINCT warehouse_id, d, greatest(s, d * 86400000) AS t FROM days
)
SELECT p.warehouse_id, CAST(DATE '1970-01-01' + CAST(p.d AS INTEGER) AS DATE) AS day,
       max(c) AS peak
FROM (
  SELECT p.warehouse_id, p.d, p.t, count(*) AS c
  FROM probes p JOIN spans x ON x.warehouse_id = p.warehouse_id AND x.s <= p.t AND p.t < x.e
  GROUP BY 1, 2, 3
) p
GROUP BY 1, 2
