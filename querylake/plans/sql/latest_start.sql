SELECT max(query_start_time) AS latest_start FROM query_history
