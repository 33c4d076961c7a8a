SELECT process_id, service, min(op_seq) AS start_seq, arg_min(op_ts, op_seq) AS start_ts,
       arg_min_null(error_text, op_seq) AS first_error, count(*) AS error_reports,
       arg_max_null(next_ts, op_seq) AS end_ts, arg_max_null(next_status, op_seq) AS end_status,
       if(end_ts < start_ts, 0, (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6) AS duration_seconds
FROM (
    SELECT *, lead(op_ts) OVER in_order AS next_ts, lead(new_status) OVER in_order AS next_status,
           count(*) FILTER (new_status IS DISTINCT FROM 'error') OVER in_order AS episode
    FROM service_ops WHERE op_kind = 'status'
    WINDOW in_order AS (PARTITION BY process_id, service ORDER BY op_seq)
)
WHERE new_status = 'error'
GROUP BY process_id, service, episode
