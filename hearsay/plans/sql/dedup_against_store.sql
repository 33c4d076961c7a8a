SELECT payload_sha256, seq AS first_seq, arrival_ts, payload_bytes, deliveries FROM unseen
