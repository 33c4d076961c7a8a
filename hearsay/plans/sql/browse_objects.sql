SELECT object_name, file_name, size AS size_bytes, size_text, updated_text || ' UTC' AS updated_text, url,
       if(md5_hash != '', md5_hash[:8], 'N/A') AS md5_short, is_tracked
FROM catalogue
