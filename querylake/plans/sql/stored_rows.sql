SELECT * FROM query_history
