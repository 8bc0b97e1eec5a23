SELECT query_id, user_id, executed_as_user_id, executed_as_user_name
FROM query_history
WHERE user_id IS NOT NULL AND executed_as_user_id IS NOT NULL AND user_id <> executed_as_user_id
