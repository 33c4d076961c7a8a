SELECT request_id, object_name, url IS NOT NULL AS found, size AS size_bytes, url, target_path, already_tracked
FROM (
    SELECT request_id, if(requested_name LIKE 'daily/%', '', 'daily/') || requested_name AS object_name
    FROM add_requests
)
LEFT JOIN catalogue USING (object_name)
