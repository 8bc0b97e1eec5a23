SELECT * FROM query_history WHERE query_start_date >= DATE '2026-10-18'
