SELECT object_name, size AS size_bytes, url, target_path, already_tracked
FROM catalogue WHERE NOT is_tracked AND size >= 1024
