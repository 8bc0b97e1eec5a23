SELECT CASE WHEN regexp_matches(error_message, '^\[[^\]]*\]')
            THEN regexp_extract(error_message, '^\[([^\]]*)\]', 1) ELSE 'OTHER' END AS error_class,
       count(*) AS failures,
       count(DISTINCT user_id) AS users,
       max(query_start_time) AS last_start
FROM query_history
WHERE upper(trim(status)) = 'FAILED' AND error_message IS NOT NULL
GROUP BY 1
