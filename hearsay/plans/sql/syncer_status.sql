SELECT process_id, count(*) OVER (PARTITION BY process_id) AS reports, report_ts AS last_sync_ts,
       total_files, total_bytes,
       CASE WHEN total_bytes < 1024 THEN total_bytes || ' B'
            WHEN total_bytes < 1048576 THEN printf('%.1f KB', total_bytes / 1024)
            WHEN total_bytes < 1073741824 THEN printf('%.1f MB', total_bytes / 1048576)
            ELSE printf('%.1f GB', total_bytes / 1073741824) END AS size_text,
       (SELECT count(file_content) FILTER (NOT is_link)
        FROM tracked JOIN archive_files ON tracked_path = file_path) AS local_files,
       (SELECT count(*) - count(file_content) FILTER (NOT is_link)
        FROM tracked LEFT JOIN archive_files ON tracked_path = file_path) AS remote_files
FROM repository_reports JOIN report_totals USING (report_id)
QUALIFY row_number() OVER (PARTITION BY process_id ORDER BY report_ts DESC, report_id DESC) = 1
