SELECT user_id,
       count(*) AS queries,
       count(*) FILTER (WHERE upper(trim(status)) = 'FINISHED') AS finished,
       count(*) FILTER (WHERE upper(trim(status)) = 'FAILED') AS failed,
       count(*) FILTER (WHERE upper(trim(status)) = 'CANCELED') AS canceled,
       CAST(sum(rows_produced) AS BIGINT) AS rows_produced,
       min(query_start_time) AS first_start,
       max(query_start_time) AS last_start
FROM query_history
GROUP BY user_id
