SELECT * EXCLUDE (query_start_date) FROM query_history
