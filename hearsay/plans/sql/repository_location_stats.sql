SELECT count(*) AS total_files, count(file_content) FILTER (NOT is_link) AS local_files,
       total_files - local_files AS remote_files,
       coalesce(sum(coalesce(octet_length(file_content), size_bytes)), 0)::BIGINT AS total_bytes
FROM tracked
LEFT JOIN archive_files ON tracked_path = file_path
LEFT JOIN bucket_objects ON tracked_path = object_name
