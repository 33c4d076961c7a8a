SELECT process_id, service, if(message_count IS NULL, 'stopped', status) AS status, error_text, last_update,
       coalesce(message_count, 0) AS message_count, last_message_ts
FROM (SELECT DISTINCT process_id, unnest(['bridge', 'dedup', 'archiver', 'syncer']) AS service FROM status_ops)
LEFT JOIN services USING (process_id, service)
