SELECT query_id, query_start_time, e.key AS metric, e.value AS value
FROM (SELECT query_id, query_start_time, unnest(map_entries(metrics)) AS e
      FROM query_history WHERE metrics IS NOT NULL)
