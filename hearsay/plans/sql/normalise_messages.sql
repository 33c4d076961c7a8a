SELECT seq, arrival_ts, message_type, payload_bytes < body_bytes AS stripped, body_bytes, payload_bytes, payload_sha256
FROM messages
