SELECT timezone('UTC', since) AS gap_start, timezone('UTC', until) AS gap_end,
       date_diff('hour', since, until) AS missing_hours,
       (SELECT count(*) FROM objects WHERE name_time >= since AND name_time < until) AS undersized_objects
FROM (
    SELECT covered + INTERVAL 1 HOUR AS since, lead(covered) OVER (ORDER BY covered) AS until
    FROM (SELECT DISTINCT date_trunc('hour', name_time) AS covered FROM objects WHERE size >= 1024)
)
WHERE until > since
