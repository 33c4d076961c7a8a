SELECT message_id, sha256(payload) AS payload_sha256, octet_length(payload) AS payload_bytes, NULL::BIGINT AS first_seq
FROM seen_messages
UNION ALL
SELECT message_id, payload_sha256, payload_bytes, seq FROM unseen
