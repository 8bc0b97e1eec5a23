SELECT fetch_id,
       CAST(DATE '1970-01-01' + CAST(floor(window_start_ms / 86400000) AS INTEGER) AS DATE) AS floor_date
FROM fetches
