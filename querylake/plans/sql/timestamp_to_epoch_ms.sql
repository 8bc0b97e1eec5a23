SELECT config_id,
       epoch_us(start_time) // 1000 AS start_time_ms,
       epoch_us(end_time) // 1000 AS end_time_ms,
       epoch_us(as_of) // 1000 AS as_of_ms
FROM run_configs
