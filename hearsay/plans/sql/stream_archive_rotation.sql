SELECT hour_start, strftime(arg_min(arrival_utc, seq), 'frames-%Y%m%d%H%M.gsp') AS file_name,
       count(*) AS records, 4 + sum(framed_bytes)::BIGINT AS archive_bytes,
       sha256(unhex('47535001' || string_agg(prefix_hex || payload, '' ORDER BY seq))) AS content_sha256
FROM messages GROUP BY hour_start
