SELECT payload_sha256, seq AS first_seq, channel_id, ('0x' || channel_id[1:6])::INT AS block_height,
       ('0x' || channel_id[7:12])::INT AS tx_index, ('0x' || channel_id[13:16])::INT AS output_index,
       node_1, node_2, features_hex
FROM firsts JOIN channel_announcements USING (payload)
