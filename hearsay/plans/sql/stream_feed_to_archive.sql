SELECT payload_sha256, hour_start, message_type, payload_bytes FROM unseen
