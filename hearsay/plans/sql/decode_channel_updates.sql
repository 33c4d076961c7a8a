SELECT payload_sha256, seq AS first_seq, channel_id, direction, disabled, stated_time, expiry_delta,
       min_msat, base_fee_msat, fee_ppm, max_msat
FROM firsts JOIN channel_updates USING (payload)
