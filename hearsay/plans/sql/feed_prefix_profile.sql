SELECT body[:4] AS prefix_hex, count(*) AS messages, min(body_bytes) AS min_bytes, max(body_bytes) AS max_bytes,
       sum(body_bytes)::BIGINT AS total_bytes
FROM bodies GROUP BY ALL
