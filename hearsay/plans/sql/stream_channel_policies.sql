SELECT channel_id, direction, stated_time, disabled, expiry_delta, base_fee_msat, fee_ppm, payload_sha256
FROM firsts JOIN channel_updates USING (payload)
QUALIFY row_number() OVER (PARTITION BY channel_id, direction ORDER BY stated_time DESC, payload DESC) = 1
