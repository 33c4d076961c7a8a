SELECT object_name, row_number() OVER (ORDER BY object_name DESC) AS list_position, file_name, size AS size_bytes,
       size_text, updated_text, count(*) OVER () AS total_missing
FROM catalogue WHERE NOT is_tracked
