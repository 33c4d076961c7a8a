WITH relayed AS (
    SELECT * FROM bodies WHERE body_bytes >= 2
), open_file AS (
    SELECT * FROM unseen WHERE hour_start = (SELECT max(hour_start) FROM unseen)
)
SELECT 'bridge' AS stage, 'stopped' AS status, count(*) AS incoming, (SELECT count(*) FROM relayed) AS outgoing,
       arg_max(arrival_ts, seq) AS last_processed_ts, NULL AS db_size,
       NULL AS current_file, NULL AS current_file_messages, NULL AS current_file_bytes
FROM bodies
UNION ALL
SELECT 'dedup', 'stopped', count(*), (SELECT count(*) FROM unseen), arg_max(arrival_ts, seq),
       (SELECT coalesce(max(message_id), 0) FROM stored) + (SELECT count(*) FROM unseen), NULL, NULL, NULL
FROM relayed
UNION ALL
SELECT 'archiver', 'stopped', count(*), count(*), arg_max(arrival_ts, seq), NULL,
       (SELECT strftime(arg_min(arrival_utc, seq), 'frames-%Y%m%d%H%M.gsp') FROM open_file),
       (SELECT nullif(count(*), 0) FROM open_file),
       (SELECT 4 + sum(framed_bytes)::BIGINT FROM open_file)
FROM unseen
