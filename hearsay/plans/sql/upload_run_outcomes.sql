SELECT run_id, count(*) AS attempts, count(*) FILTER (succeeded) AS successes,
       count(*) FILTER (NOT succeeded) AS failures,
       if(failures = 0, 'running', 'error') AS status,
       if(failures = 0, NULL, 'Processed ' || successes || ' files, ' || failures || ' failed') AS status_text,
       coalesce(list(file_name ORDER BY file_name) FILTER (NOT succeeded), []) AS failed_files
FROM upload_attempts GROUP BY run_id
