SELECT *, lag(file_name) OVER in_order AS previous_file, lag(records) OVER in_order AS previous_records,
       lag(archive_bytes) OVER in_order AS previous_bytes
FROM (
    SELECT 'hourly' AS rotation, hour_start AS period_start, min(seq) AS opened_seq,
           strftime(arg_min(arrival_utc, seq), 'frames-%Y%m%d%H%M.gsp') AS file_name,
           count(*) AS records, 4 + sum(framed_bytes)::BIGINT AS archive_bytes
    FROM firsts GROUP BY hour_start
    UNION ALL
    SELECT 'daily', timezone('UTC', arrival_day::TIMESTAMP), min(seq), strftime(arrival_day, 'frames-%Y%m%d0000.gsp'),
           count(*), 4 + sum(framed_bytes)::BIGINT
    FROM firsts GROUP BY arrival_day
)
WINDOW in_order AS (PARTITION BY rotation ORDER BY period_start)
