SELECT seq, arrival_ts, if(body_bytes < 2, 'too_short', 'unknown_prefix') AS reason, body_bytes, body[:4] AS prefix_hex
FROM deliveries WHERE NOT is_valid
