SELECT seq AS first_seq, hour_start, row_number() OVER so_far AS record_no, prefix_hex, framed_bytes,
       (4 + sum(framed_bytes) OVER so_far - framed_bytes)::BIGINT AS byte_offset,
       (4 + sum(framed_bytes) OVER so_far)::BIGINT AS file_bytes_after
FROM firsts WINDOW so_far AS (PARTITION BY hour_start ORDER BY seq)
