SELECT DISTINCT seq, rotation,
       to_timestamp((floor(epoch(arrival_ts) / seconds) + 1) * seconds) AS next_rotation,
       (epoch_us(next_rotation) - epoch_us(arrival_ts)) // 1000000 AS wait_seconds,
       CASE WHEN wait_seconds < 60 THEN wait_seconds || 's'
            WHEN wait_seconds < 3600 THEN printf('%dm %ds', wait_seconds // 60, wait_seconds % 60)
            ELSE printf('%dh %dm', wait_seconds // 3600, wait_seconds % 3600 // 60) END AS wait_text
FROM (SELECT *, unnest(['hourly', 'daily']) AS rotation, unnest([3600, 86400]) AS seconds FROM feed_messages)
