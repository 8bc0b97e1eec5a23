SELECT query_start_date, count(*) AS row_count
FROM query_history
GROUP BY query_start_date
