SELECT timezone('UTC', arrival_ts)::DATE AS arrival_day,
       CASE WHEN length_hex = '' THEN 'unfinished_length'
            WHEN 2 * stated > length(rest) THEN 'cut_short'
            WHEN stated < 2 THEN 'inner_too_short'
            WHEN NOT regexp_matches(rest, '^010[012]') THEN 'unknown_inner'
            WHEN 2 * stated < length(rest) THEN 'opened_with_trailing'
            ELSE 'opened' END AS outcome,
       count(*) AS messages, sum(body_bytes)::BIGINT AS body_bytes, min(seq) AS example_seq
FROM envelopes WHERE is_valid AND body[:2] = '0a' GROUP BY ALL
