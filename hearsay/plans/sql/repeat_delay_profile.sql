SELECT message_type, repeated_payloads, repeats,
       delays[(50 * repeats + 99) // 100] AS p50_seconds,
       delays[(90 * repeats + 99) // 100] AS p90_seconds,
       delays[(99 * repeats + 99) // 100] AS p99_seconds,
       delays[-1] AS max_seconds
FROM (
    SELECT message_type, count(DISTINCT payload) AS repeated_payloads, count(*) AS repeats,
           list(delay ORDER BY delay) AS delays
    FROM (
        SELECT message_type, payload,
               (epoch_us(arrival_ts) - min(epoch_us(arrival_ts)) OVER (PARTITION BY payload)) / 1e6 AS delay
        FROM (SELECT DISTINCT * FROM messages)
        QUALIFY row_number() OVER (PARTITION BY payload ORDER BY arrival_ts, seq) > 1
    )
    GROUP BY message_type
)
