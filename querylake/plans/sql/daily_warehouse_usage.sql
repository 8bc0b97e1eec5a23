SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_ms(query_start_time) / 86400000) AS INTEGER) AS DATE) AS day,
       warehouse_id,
       count(*) AS queries,
       count(*) FILTER (WHERE upper(trim(status)) = 'FINISHED') AS finished,
       count(*) FILTER (WHERE upper(trim(status)) = 'FAILED') AS failed,
       count(*) FILTER (WHERE upper(trim(status)) = 'CANCELED') AS canceled,
       CAST(sum(duration) AS BIGINT) AS total_duration_ms,
       max(duration) AS max_duration_ms
FROM query_history
WHERE query_start_time IS NOT NULL
GROUP BY 1, 2
