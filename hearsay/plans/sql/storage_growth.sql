SELECT name_day, count(*) AS objects, sum(size)::BIGINT AS day_bytes,
       (sum(sum(size)) OVER (ORDER BY name_day))::BIGINT AS cumulative_bytes,
       count(*) FILTER (is_untracked) AS untracked_objects, sum(if(is_untracked, size, 0))::BIGINT AS untracked_bytes
FROM (
    SELECT *, name_time::DATE AS name_day,
           file_name NOT IN (SELECT split_part(tracked_path, '/', -1) FROM tracked) AS is_untracked
    FROM objects WHERE name_time IS NOT NULL
)
GROUP BY name_day
