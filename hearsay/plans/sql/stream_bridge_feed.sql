SELECT seq, arrival_ts, sent_ts, coalesce(len(headers), 0)::INT AS header_count, octet_length(body) AS body_bytes,
       sha256(body) AS body_sha256
FROM feed_messages WHERE octet_length(body) >= 2
