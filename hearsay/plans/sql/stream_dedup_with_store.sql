SELECT payload_sha256, seq AS first_seq, arrival_ts, message_id FROM unseen
