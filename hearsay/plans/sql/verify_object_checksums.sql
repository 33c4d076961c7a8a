SELECT file_path, object_name, local_bytes, local_md5, outcome FROM checksums
