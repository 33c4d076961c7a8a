SELECT count(*) AS objects, (SELECT count(*) FROM tracked) AS tracked_paths,
       count(*) FILTER (is_tracked) AS synced, count(*) FILTER (NOT is_tracked) AS missing,
       (SELECT count(*) FROM tracked ANTI JOIN objects ON tracked_path = object_name) AS orphaned,
       coalesce(sum(size), 0)::BIGINT AS total_bytes,
       coalesce(sum(size) FILTER (NOT is_tracked), 0)::BIGINT AS missing_bytes,
       100 * count(*) FILTER (is_tracked) / nullif(count(*), 0) AS sync_percent
FROM catalogue
