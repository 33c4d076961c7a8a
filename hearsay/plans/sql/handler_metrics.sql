SELECT metric_key, count(*) AS processes, count(num_value) AS numeric_processes,
       coalesce(sum(num_value), 0) AS total_value, max(num_value) AS max_value
FROM counters WHERE starts_with(metric_key, 'dedup.') GROUP BY metric_key
