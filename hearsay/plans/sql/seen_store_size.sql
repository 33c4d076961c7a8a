SELECT max(message_id) AS max_id, count(*) AS messages, max(message_id) - count(*) AS id_surplus,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM seen_messages
