SELECT object_name AS full_path, if(is_tracked, 'both', 'missing') AS state, size AS size_bytes FROM catalogue
UNION ALL
SELECT tracked_path, 'orphan', NULL FROM tracked ANTI JOIN objects ON tracked_path = object_name
