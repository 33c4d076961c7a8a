-- Terms that the statements in this folder share. Bytes are handled as lower-case hex text, which
-- compares and sorts as the bytes do.
WITH
bodies AS (
    SELECT seq, arrival_ts, sent_ts, headers,
           coalesce(lower(hex(body)), '') AS body,
           coalesce(octet_length(body), 0) AS body_bytes
    FROM feed_messages
),
envelopes AS (
    SELECT *,
           regexp_matches(body, '^(010[012]|0a..)') AS is_valid,
           regexp_extract(body, '^0a((?:[89a-f].){0,9}[0-7].)', 1) AS length_hex,
           list_sum([(('0x' || length_hex[2 * i + 1:2 * i + 2])::INT % 128) * pow(128, i)
                     FOR i IN range(length(length_hex) // 2)]) AS stated,
           body[length(length_hex) + 3:] AS rest
    FROM bodies
),
deliveries AS (
    SELECT *,
           CASE WHEN stated BETWEEN 2 AND length(rest) // 2 AND regexp_matches(rest, '^010[012]')
                THEN rest[:2 * stated::BIGINT]
                WHEN is_valid THEN body END AS payload
    FROM envelopes
),
stored AS (
    SELECT message_id, lower(hex(payload)) AS payload FROM seen_messages
),
messages AS (
    SELECT seq, arrival_ts, sent_ts, body_bytes, payload,
           sha256(unhex(payload)) AS payload_sha256,
           length(payload) // 2 AS payload_bytes,
           CASE WHEN payload_bytes < 253 THEN printf('%02x', payload_bytes)
                WHEN payload_bytes < 65536 THEN printf('fd%04x', payload_bytes)
                ELSE printf('fe%08x', payload_bytes) END AS prefix_hex,
           payload_bytes + length(prefix_hex) // 2 AS framed_bytes,
           CASE payload[:4] WHEN '0100' THEN 'channel_announcement' WHEN '0101' THEN 'node_announcement'
                            WHEN '0102' THEN 'channel_update' ELSE 'wrapped_unknown' END AS message_type,
           timezone('UTC', arrival_ts) AS arrival_utc,
           arrival_utc::DATE AS arrival_day,
           timezone('UTC', date_trunc('hour', arrival_utc)) AS hour_start
    FROM deliveries WHERE is_valid
),
firsts AS (
    SELECT *, count(*) OVER (PARTITION BY payload) AS deliveries
    FROM messages QUALIFY row_number() OVER (PARTITION BY payload ORDER BY seq) = 1
),
unseen AS (
    SELECT *, (SELECT coalesce(max(message_id), 0) FROM stored) + row_number() OVER (ORDER BY seq) AS message_id
    FROM firsts ANTI JOIN stored USING (payload)
),
collected AS (
    SELECT payload FROM messages UNION SELECT payload FROM stored
),
channel_announcements AS (
    SELECT payload, payload[521:520 + f] AS features_hex, payload[585 + f:600 + f] AS channel_id,
           payload[601 + f:666 + f] AS node_1, payload[667 + f:732 + f] AS node_2
    FROM (SELECT payload, 2 * ('0x0' || payload[517:520])::INT AS f FROM collected)
    WHERE payload[:4] = '0100' AND length(payload) >= 864 + f
),
node_announcements AS (
    SELECT payload, ('0x0' || payload[137 + f:144 + f])::BIGINT AS stated_time, payload[145 + f:210 + f] AS node_id,
           payload[211 + f:216 + f] AS colour, payload[217 + f:280 + f] AS alias_hex
    FROM (SELECT payload, 2 * ('0x0' || payload[133:136])::INT AS f FROM collected)
    WHERE payload[:4] = '0101' AND length(payload) >= 284 + f + 2 * ('0x0' || payload[281 + f:284 + f])::INT
),
channel_updates AS (
    SELECT payload, payload[197:212] AS channel_id,
           ('0x0' || payload[213:220])::BIGINT AS stated_time,
           ('0x0' || payload[221:222])::INT % 2 = 1 AS has_maximum,
           ('0x0' || payload[223:224])::INT % 2 AS direction,
           ('0x0' || payload[223:224])::INT % 4 >= 2 AS disabled,
           ('0x0' || payload[225:228])::INT AS expiry_delta,
           ('0x0' || payload[229:244])::UBIGINT::DECIMAL(20, 0) AS min_msat,
           ('0x0' || payload[245:252])::BIGINT AS base_fee_msat,
           ('0x0' || payload[253:260])::BIGINT AS fee_ppm,
           if(has_maximum, ('0x0' || payload[261:276])::UBIGINT::DECIMAL(20, 0), NULL) AS max_msat
    FROM collected WHERE payload[:4] = '0102' AND length(payload) >= if(has_maximum, 276, 260)
),
objects AS (
    SELECT object_name, md5_hash, coalesce(size_bytes, 0) AS size,
           split_part(object_name, '/', -1) AS file_name,
           strftime(timezone('UTC', updated_ts), '%Y-%m-%d %H:%M') AS updated_text,
           CASE WHEN size < 1024 THEN size || ' B'
                WHEN size < 1048576 THEN printf('%.1f KB', size / 1024)
                WHEN size < 1073741824 THEN printf('%.1f MB', size / 1048576)
                ELSE printf('%.2f GB', size / 1073741824) END AS size_text,
           if(file_name LIKE 'frames-0000%', NULL,
              try_strptime(regexp_extract(file_name, '^frames-(\d{12})', 1), '%Y%m%d%H%M')) AS name_time
    FROM bucket_objects WHERE object_name LIKE 'daily/%' AND object_name NOT LIKE '%/'
),
tracked AS (
    SELECT regexp_extract(
               line_text, replace('(?s)^[_]*[^_]+[_]+([^_](.*[^_])?)', '_', '\x{9}-\x{d}\x{85}\pZ'), 1
           ) AS tracked_path,
           min(line_no) AS first_line_no, count(*) AS line_count
    FROM tracked_lines WHERE tracked_path != '' GROUP BY tracked_path
),
catalogue AS (
    SELECT *, 'https://store.invalid/archive/' || object_name AS url,
           object_name IN (SELECT tracked_path FROM tracked) AS is_tracked,
           target_path IN (SELECT tracked_path FROM tracked) AS already_tracked
    FROM (
        SELECT *, regexp_extract(file_name, 'frames-(\d{4})', 1) AS year_text,
               if(year_text = '', object_name, 'daily/' || year_text || '/' || file_name) AS target_path
        FROM objects
    )
),
counter_ops AS (
    SELECT *,
           count(*) FILTER (op_kind != 'increment') OVER (PARTITION BY process_id, metric_key ORDER BY op_seq) AS era,
           CASE WHEN op_kind = 'increment' THEN coalesce(num_value, 1) WHEN op_kind = 'reset' THEN 0
                WHEN text_value IS NULL THEN num_value END AS amount
    FROM (SELECT DISTINCT * FROM metric_ops WHERE op_kind IN ('set', 'increment', 'reset'))
),
counter_steps AS (
    SELECT process_id, metric_key, op_seq, op_ts,
           if(first(amount) OVER so_far IS NULL, NULL, sum(amount) OVER so_far) AS num_value,
           first(if(op_kind = 'set', text_value, NULL)) OVER so_far AS text_value
    FROM counter_ops WINDOW so_far AS (PARTITION BY process_id, metric_key, era ORDER BY op_seq)
),
counters AS (
    SELECT process_id, metric_key, arg_max_null(num_value, op_seq) AS num_value,
           arg_max_null(text_value, op_seq) AS text_value, count(*) AS operations, max(op_seq) AS last_op_seq
    FROM counter_steps GROUP BY ALL
),
service_ops AS (
    SELECT DISTINCT * FROM status_ops
    WHERE service IN ('bridge', 'dedup', 'archiver', 'syncer') AND op_kind IN ('status', 'message')
),
services AS (
    SELECT process_id, service,
           if(bool_or(op_kind = 'status'), arg_max_null(new_status, op_seq) FILTER (op_kind = 'status'), 'stopped')
               AS status,
           arg_max_null(error_text, op_seq) FILTER (op_kind = 'status') AS error_text,
           arg_max(op_ts, op_seq) FILTER (op_kind = 'status') AS last_update,
           count(*) FILTER (op_kind = 'message') AS message_count,
           arg_max(op_ts, op_seq) FILTER (op_kind = 'message') AS last_message_ts
    FROM service_ops GROUP BY process_id, service
),
report_totals AS (
    SELECT report_id,
           coalesce(if(regexp_full_match(files, '\d+'), try_cast(files AS BIGINT), NULL), 0) AS total_files,
           coalesce(if(len(words) = 2 AND regexp_full_match(words[1], '\d+(\.\d+)?'),
                       try_cast(floor(try_cast(words[1] AS DOUBLE) * pow(1024, unit_power)) AS BIGINT), NULL), 0)
               AS total_bytes
    FROM (
        SELECT report_id,
               [trim(regexp_replace(line, '[\t\x0b\f\r]', chr(9), 'g'), ' ' || chr(9))
                FOR line IN string_split(report_text, chr(10))] AS lines,
               trim([line[31:] FOR line IN lines IF line LIKE 'annexed files in working tree:%'][-1], ' ' || chr(9))
                   AS files,
               regexp_extract_all(
                   [line[39:] FOR line IN lines IF line LIKE 'size of annexed files in working tree:%'][-1], '[^ \t]+'
               ) AS words,
               coalesce(list_position(['KB', 'MB', 'GB', 'TB'], upper(words[2])), 0) AS unit_power
        FROM repository_reports
    )
),
checksums AS (
    SELECT held.*,
           CASE WHEN listed.object_name IS NULL THEN 'not_uploaded'
                WHEN size_bytes != local_bytes THEN 'size_differs'
                WHEN md5_hash IS NULL OR md5_hash = '' THEN 'no_checksum'
                WHEN md5_hash != local_md5 THEN 'checksum_differs'
                ELSE 'verified' END AS outcome
    FROM (
        SELECT file_path, 'daily/' || split_part(file_path, '/', -1) AS object_name,
               octet_length(file_content) AS local_bytes, to_base64(unhex(md5(file_content))) AS local_md5
        FROM archive_files WHERE file_content IS NOT NULL AND file_path LIKE '%.gsp.bz2'
    ) AS held
    LEFT JOIN bucket_objects AS listed ON held.object_name = listed.object_name
)
