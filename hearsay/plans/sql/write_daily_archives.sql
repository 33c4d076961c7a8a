SELECT strftime(arrival_day, 'frames-%Y%m%d0000.gsp') AS file_name,
       count(*) AS records, sum(payload_bytes)::BIGINT AS payload_bytes, 4 + sum(framed_bytes)::BIGINT AS archive_bytes,
       sha256(unhex('47535001' || string_agg(prefix_hex || payload, '' ORDER BY seq))) AS content_sha256
FROM firsts GROUP BY arrival_day
