SELECT file_name, coalesce(listed, 0) AS objects, coalesce(paths, 0) AS tracked_paths,
       CASE WHEN paths IS NULL THEN 'missing' WHEN listed IS NULL THEN 'orphan'
            WHEN same_path THEN 'same_path' ELSE 'other_folder' END AS state,
       coalesce(bytes, 0)::BIGINT AS object_bytes
FROM (SELECT file_name, count(*) AS listed, sum(size) AS bytes, bool_or(is_tracked) AS same_path
      FROM catalogue GROUP BY ALL)
FULL JOIN (SELECT split_part(tracked_path, '/', -1) AS file_name, count(*) AS paths FROM tracked GROUP BY ALL)
USING (file_name)
