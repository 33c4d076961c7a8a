WITH figures AS (
    PIVOT (
        SELECT process_id, replace(metric_key, '.', '_') AS figure, if(operations IS NULL, 0, num_value) AS shown
        FROM (
            SELECT DISTINCT process_id, unnest([
                'bridge.incoming', 'bridge.published', 'bridge.invalid', 'bridge.errors', 'bridge.publish_errors',
                'dedup.incoming', 'dedup.outgoing', 'dedup.db_size', 'dedup.duplicates', 'dedup.errors',
                'archiver.incoming', 'archiver.errors', 'archiver.current_file_messages',
                'archiver.current_file_bytes', 'archiver.seconds_since_rotation'
            ]) AS metric_key
            FROM metric_ops
        )
        LEFT JOIN counters USING (process_id, metric_key)
    )
    ON figure IN (
        bridge_incoming, bridge_published, bridge_invalid, bridge_errors, bridge_publish_errors,
        dedup_incoming, dedup_outgoing, dedup_db_size, dedup_duplicates, dedup_errors,
        archiver_incoming, archiver_errors, archiver_current_file_messages,
        archiver_current_file_bytes, archiver_seconds_since_rotation
    )
    USING max(shown)
)
SELECT * EXCLUDE (size, seconds, text_value), coalesce(text_value, 'N/A') AS current_file,
       CASE WHEN size < 1024 THEN size || ' B'
            WHEN size < 1048576 THEN printf('%.1f KB', size / 1024)
            WHEN size < 1073741824 THEN printf('%.1f MB', size / 1048576)
            ELSE printf('%.1f GB', size / 1073741824) END AS size_text,
       CASE WHEN seconds < 60 THEN seconds || 's'
            WHEN seconds < 3600 THEN printf('%dm %ds', seconds // 60, seconds % 60)
            ELSE printf('%dh %dm', seconds // 3600, seconds % 3600 // 60) END AS rotation_text
FROM (
    SELECT *, try_cast(trunc(archiver_current_file_bytes) AS BIGINT) AS size,
           try_cast(trunc(archiver_seconds_since_rotation) AS BIGINT) AS seconds
    FROM figures
)
LEFT JOIN (SELECT process_id, text_value FROM counters WHERE metric_key = 'archiver.current_file') USING (process_id)
