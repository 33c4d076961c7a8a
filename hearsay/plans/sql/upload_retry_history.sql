SELECT *, CASE WHEN object_name IN (SELECT object_name FROM bucket_objects)
               THEN if(failures < attempts, 'uploaded', 'unconfirmed')
               ELSE if(failures < attempts, 'vanished', 'stuck') END AS state
FROM (
    SELECT 'daily/' || file_name || if(file_name LIKE '%.gsp', '.bz2', '') AS object_name,
           count(*) AS attempts, count(*) FILTER (NOT succeeded) AS failures,
           min(attempt_ts) AS first_attempt_ts, min(attempt_ts) FILTER (succeeded) AS first_success_ts,
           last(error_text ORDER BY attempt_ts, attempt_id) FILTER (NOT succeeded) AS last_error
    FROM upload_attempts GROUP BY ALL
)
