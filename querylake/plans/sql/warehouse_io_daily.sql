SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_ms(query_start_time) / 86400000) AS INTEGER) AS DATE) AS day,
       warehouse_id,
       count(*) AS queries,
       count(metrics) AS with_metrics,
       CAST(sum(TRY_CAST(metrics['read_bytes'] AS BIGINT)) AS BIGINT) AS read_bytes,
       CAST(sum(TRY_CAST(metrics['rows_read_count'] AS BIGINT)) AS BIGINT) AS rows_read,
       CAST(sum(TRY_CAST(metrics['spill_to_disk_bytes'] AS BIGINT)) AS BIGINT) AS spilled_bytes,
       count(*) FILTER (WHERE metrics['result_from_cache'] = 'true') AS cache_hits
FROM query_history
WHERE query_start_time IS NOT NULL AND warehouse_id IS NOT NULL
GROUP BY 1, 2
