SELECT *, num_value - lag(num_value) OVER (PARTITION BY process_id, metric_key ORDER BY hour_start) AS value_change
FROM (
    SELECT process_id, metric_key, to_timestamp(floor(epoch(op_ts) / 3600) * 3600) AS hour_start,
           count(*) AS operations,
           arg_max_null(num_value, op_seq) AS num_value, arg_max_null(text_value, op_seq) AS text_value
    FROM counter_steps GROUP BY ALL
)
