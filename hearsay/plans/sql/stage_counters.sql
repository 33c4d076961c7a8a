SELECT (SELECT count(*) FROM bodies) AS bridge_incoming,
       (SELECT count(*) FROM bodies WHERE body_bytes < 2) AS bridge_invalid,
       (SELECT count(*) FROM bodies WHERE body_bytes >= 2) AS bridge_published,
       (SELECT coalesce(sum(body_bytes), 0)::BIGINT FROM bodies WHERE body_bytes >= 2) AS bridge_bytes_received,
       (SELECT count(*) FROM deliveries WHERE body_bytes >= 2 AND NOT is_valid) AS dedup_invalid,
       (SELECT count(*) FROM messages WHERE payload_bytes < body_bytes) AS dedup_stripped,
       (SELECT count(*) FROM unseen) AS dedup_unique,
       (SELECT count(*) FROM messages) - (SELECT count(*) FROM unseen) AS dedup_duplicates,
       (SELECT coalesce(sum(payload_bytes), 0)::BIGINT FROM unseen) AS archiver_bytes_written,
       (SELECT arg_max(arrival_ts, seq) FROM bodies) AS bridge_last_ts,
       (SELECT arg_max(arrival_ts, seq) FROM bodies WHERE body_bytes >= 2) AS dedup_last_ts,
       (SELECT arg_max(arrival_ts, seq) FROM unseen) AS archiver_last_ts
