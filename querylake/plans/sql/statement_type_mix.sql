SELECT statement_type,
       count(*) AS queries,
       count(*) FILTER (WHERE upper(status) = 'FAILED') AS failed,
       count(*) / (SELECT count(*) FROM query_history) AS share
FROM query_history
GROUP BY statement_type
