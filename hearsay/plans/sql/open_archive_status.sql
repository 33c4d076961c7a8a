WITH shown AS (
    SELECT process_id, as_of,
           max(text_value) FILTER (metric_key = 'archiver.current_file') AS current_file,
           if(bool_or(metric_key = 'archiver.current_file_messages'),
              max(num_value) FILTER (metric_key = 'archiver.current_file_messages'), 0) AS open_messages,
           if(bool_or(metric_key = 'archiver.current_file_bytes'),
              max(num_value) FILTER (metric_key = 'archiver.current_file_bytes'), 0) AS open_bytes
    FROM (SELECT process_id, max(op_ts) AS as_of FROM metric_ops GROUP BY process_id)
    LEFT JOIN counters USING (process_id)
    GROUP BY process_id, as_of
)
SELECT * EXCLUDE (size),
       CASE WHEN size < 1024 THEN size || ' B'
            WHEN size < 1048576 THEN printf('%.1f KB', size / 1024)
            WHEN size < 1073741824 THEN printf('%.1f MB', size / 1048576)
            ELSE printf('%.1f GB', size / 1073741824) END AS size_text,
       if(current_file IS NULL, NULL, to_timestamp((floor(epoch(as_of) / 3600) + 1) * 3600)) AS next_flush,
       (epoch_us(next_flush) - epoch_us(as_of)) // 1000000 AS flush_seconds,
       CASE WHEN flush_seconds < 60 THEN flush_seconds || 's'
            WHEN flush_seconds < 3600 THEN printf('%dm %ds', flush_seconds // 60, flush_seconds % 60)
            ELSE printf('%dh %dm', flush_seconds // 3600, flush_seconds % 3600 // 60) END AS flush_text
FROM (SELECT *, try_cast(trunc(open_bytes) AS BIGINT) AS size FROM shown)
