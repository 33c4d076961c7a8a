SELECT hour_start, message_type, deliveries, known_before, coalesce(fresh, 0) AS new_messages,
       deliveries - known_before - new_messages AS repeats, body_bytes, coalesce(fresh_bytes, 0) AS new_bytes,
       1 - new_messages / deliveries AS dropped_share
FROM (
    SELECT hour_start, message_type, count(*) AS deliveries, count(message_id) AS known_before,
           sum(body_bytes)::BIGINT AS body_bytes
    FROM messages LEFT JOIN stored USING (payload) GROUP BY ALL
)
LEFT JOIN (
    SELECT hour_start, message_type, count(*) AS fresh, sum(payload_bytes)::BIGINT AS fresh_bytes
    FROM unseen GROUP BY ALL
) USING (hour_start, message_type)
