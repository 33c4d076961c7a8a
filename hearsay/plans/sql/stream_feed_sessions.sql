SELECT min(arrival_ts) AS first_arrival_ts, max(arrival_ts) AS last_arrival_ts, count(*) AS messages,
       sum(body_bytes)::BIGINT AS body_bytes
FROM (
    SELECT *, count(*) FILTER (gap > 180000000) OVER (ORDER BY arrival_ts) AS stretch
    FROM (SELECT *, epoch_us(arrival_ts) - lag(epoch_us(arrival_ts)) OVER (ORDER BY arrival_ts) AS gap FROM bodies)
)
GROUP BY stretch
