SELECT file_path, object_name, min(tracked_path) AS tracked_path, local_bytes AS freed_bytes
FROM checksums JOIN tracked ON split_part(file_path, '/', -1) = split_part(tracked_path, '/', -1)
WHERE outcome = 'verified'
GROUP BY file_path, object_name, local_bytes
