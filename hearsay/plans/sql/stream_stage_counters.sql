SELECT * FROM (VALUES
    ('bridge.incoming', (SELECT count(*) FROM bodies)),
    ('bridge.invalid', (SELECT count(*) FROM bodies WHERE body_bytes < 2)),
    ('bridge.published', (SELECT count(*) FROM bodies WHERE body_bytes >= 2)),
    ('bridge.bytes_received', (SELECT coalesce(sum(body_bytes), 0)::BIGINT FROM bodies WHERE body_bytes >= 2)),
    ('dedup.incoming', (SELECT count(*) FROM bodies WHERE body_bytes >= 2)),
    ('dedup.invalid', (SELECT count(*) FROM deliveries WHERE body_bytes >= 2 AND NOT is_valid)),
    ('dedup.protobuf_stripped', (SELECT count(*) FROM messages WHERE payload_bytes < body_bytes)),
    ('dedup.unique', (SELECT count(*) FROM firsts)),
    ('dedup.duplicates', (SELECT count(*) - count(DISTINCT payload) FROM messages)),
    ('archiver.bytes_written', (SELECT coalesce(sum(payload_bytes), 0)::BIGINT FROM firsts))
) AS totals (metric_key, total)
