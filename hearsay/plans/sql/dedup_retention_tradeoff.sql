WITH gaps AS (
    SELECT payload, payload_bytes,
           epoch_us(arrival_ts) - lag(epoch_us(arrival_ts)) OVER (PARTITION BY payload ORDER BY arrival_ts) AS gap
    FROM (SELECT DISTINCT * FROM messages)
)
SELECT *, leaked_repeats / nullif(repeats, 0) AS leaked_share
FROM (
    SELECT retention_seconds, (SELECT count(gap) FROM gaps) AS repeats, count(gap) AS leaked_repeats,
           count(DISTINCT payload) AS leaked_payloads, coalesce(sum(payload_bytes), 0)::BIGINT AS leaked_bytes
    FROM (SELECT unnest([60, 3600, 21600, 86400, 604800])::BIGINT AS retention_seconds)
    LEFT JOIN gaps ON gap > retention_seconds * 1000000
    GROUP BY retention_seconds
)
