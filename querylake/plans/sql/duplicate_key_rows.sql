SELECT query_id, count(*) AS row_count, count(DISTINCT status) AS status_count
FROM query_history
WHERE query_id IS NOT NULL
GROUP BY query_id
HAVING count(*) >= 2
