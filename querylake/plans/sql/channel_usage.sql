SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_ms(query_start_time) / 86400000) AS INTEGER) AS DATE) AS day,
       channel_used['name'] AS channel,
       count(*) AS queries
FROM query_history
WHERE query_start_time IS NOT NULL
GROUP BY 1, 2
