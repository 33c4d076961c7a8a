SELECT file_path, if(is_plain, 'compress', 'upload') AS action, file_path || if(is_plain, '.bz2', '') AS object_name,
       octet_length(file_content) AS source_bytes,
       row_number() OVER (ORDER BY is_plain DESC, file_path) AS plan_position
FROM (SELECT *, file_path LIKE '%.gsp' AS is_plain FROM archive_files)
WHERE NOT is_link AND file_content IS NOT NULL AND regexp_full_match(file_path, 'daily/frames-[^/]*\.gsp(\.bz2)?')
