SELECT config_id,
       CASE WHEN regexp_full_match(backfill_period, '\s*([0-9]+) (day|hour)s?\s*', 'i') THEN
         timezone('UTC', date_trunc('day', timezone('UTC', as_of)))
         - to_milliseconds(CAST(regexp_extract(backfill_period, '([0-9]+)', 1) AS BIGINT)
                           * CASE WHEN lower(regexp_extract(backfill_period, '(?i)(day|hour)', 1)) = 'day'
                                  THEN 86400000 ELSE 3600000 END)
       END AS backfill_start
FROM run_configs
