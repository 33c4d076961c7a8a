SELECT hour_start, count(*) AS messages, sum(payload_bytes)::BIGINT AS payload_bytes,
       4 + sum(framed_bytes)::BIGINT AS archive_bytes, max(arrival_ts) AS last_arrival_ts
FROM messages GROUP BY hour_start
