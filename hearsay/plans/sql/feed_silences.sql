SELECT *, (
    SELECT count(DISTINCT op_seq) FROM status_ops
    WHERE service = 'bridge' AND op_kind = 'status' AND new_status = 'error'
      AND op_ts >= silence_start AND op_ts < silence_end
) AS bridge_errors
FROM (
    SELECT arrival_ts AS silence_start, lead(arrival_ts) OVER (ORDER BY arrival_ts) AS silence_end,
           (epoch_us(silence_end) - epoch_us(arrival_ts)) / 1e6 AS silence_seconds
    FROM feed_messages
)
WHERE silence_seconds > 180
