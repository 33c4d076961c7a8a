SELECT (row_number() OVER (ORDER BY object_name DESC))::INT AS list_position, object_name, file_name,
       size AS size_bytes, size_text, updated_text,
       count(*) OVER () AS total_objects, (sum(size) OVER ())::BIGINT AS total_bytes
FROM objects QUALIFY list_position <= 50
