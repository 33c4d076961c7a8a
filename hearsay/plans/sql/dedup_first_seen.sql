SELECT payload_sha256, seq AS first_seq, arrival_ts, sent_ts, message_type, payload_bytes, deliveries FROM firsts
