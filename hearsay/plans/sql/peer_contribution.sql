SELECT peer, count(*) AS deliveries, count(*) FILTER (payload IS NULL) AS invalid_deliveries,
       count(DISTINCT payload) AS distinct_payloads, count(payload) FILTER (is_first) AS first_payloads,
       count(DISTINCT payload) FILTER (is_sole) AS sole_payloads
FROM (
    SELECT *, seq = min(seq) OVER same AS is_first, min(peer) OVER same = max(peer) OVER same AS is_sole
    FROM (
        SELECT DISTINCT seq, payload,
               coalesce([h.header_value FOR h IN headers IF h.header_name = 'peer'][1], '(unknown)') AS peer
        FROM deliveries
    )
    WINDOW same AS (PARTITION BY payload)
)
GROUP BY peer
