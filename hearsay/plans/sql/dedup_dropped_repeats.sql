SELECT min(seq) OVER (PARTITION BY payload) AS first_seq,
       row_number() OVER (PARTITION BY payload ORDER BY seq) - 1 AS repeat_no, seq, arrival_ts, payload_sha256
FROM messages QUALIFY repeat_no > 0
