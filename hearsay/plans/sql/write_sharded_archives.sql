SELECT arrival_day, shard, strftime(arrival_day, 'frames-%Y%m%d0000') || printf('-%03d.gsp.bz2', shard) AS file_name,
       count(*) AS records, 4 + sum(framed_bytes)::BIGINT AS archive_bytes,
       sha256(unhex('47535001' || string_agg(prefix_hex || payload, '' ORDER BY seq))) AS content_sha256
FROM (
    SELECT *, (8 * (sum(framed_bytes) OVER (PARTITION BY arrival_day ORDER BY seq) - framed_bytes)
               // sum(framed_bytes) OVER (PARTITION BY arrival_day))::INT AS shard
    FROM firsts
)
GROUP BY arrival_day, shard
