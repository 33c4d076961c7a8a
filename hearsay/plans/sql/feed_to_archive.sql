SELECT hour_start, strftime(arg_min(arrival_utc, seq), 'frames-%Y%m%d%H%M.gsp.bz2') AS file_name,
       count(*) AS records, sum(payload_bytes)::BIGINT AS payload_bytes, 4 + sum(framed_bytes)::BIGINT AS archive_bytes,
       sha256(unhex('47535001' || string_agg(prefix_hex || payload, '' ORDER BY seq))) AS content_sha256
FROM unseen GROUP BY hour_start
