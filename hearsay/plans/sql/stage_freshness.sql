SELECT process_id, stage, age_seconds,
       CASE WHEN (text_value IS NULL AND num_value IS NULL) OR text_value = '' OR num_value = 0 THEN 'Never'
            WHEN age_seconds IS NULL THEN 'Unknown'
            WHEN age_seconds < 60 THEN age_seconds || 's ago'
            WHEN age_seconds < 3600 THEN age_seconds // 60 || 'm ago'
            WHEN age_seconds < 86400 THEN age_seconds // 3600 || 'h ago'
            ELSE age_seconds // 86400 || 'd ago' END AS age_text
FROM (
    SELECT stages.*, num_value, text_value,
           if(text_value NOT LIKE '0000%' AND regexp_full_match(
                  text_value,
                  '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'),
              ((SELECT epoch_us(max(op_ts)) FROM metric_ops)
               - epoch_us(try_cast(text_value AS TIMESTAMPTZ))) // 1000000,
              NULL) AS age_seconds
    FROM (SELECT DISTINCT process_id, unnest(['bridge', 'dedup', 'archiver']) AS stage FROM metric_ops) AS stages
    LEFT JOIN counters ON stages.process_id = counters.process_id AND metric_key = stage || '.last_processed_time'
)
