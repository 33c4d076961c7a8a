SELECT channel_id, direction, version_no, count(*) AS updates, min(stated_time) AS valid_from,
       lead(min(stated_time)) OVER (PARTITION BY channel_id, direction ORDER BY version_no) AS valid_to,
       disabled, expiry_delta, base_fee_msat, fee_ppm
FROM (
    SELECT *, count(*) FILTER (changes) OVER (PARTITION BY channel_id, direction ORDER BY stated_time, payload)
              AS version_no
    FROM (
        SELECT *, concat_ws(' ', disabled, expiry_delta, base_fee_msat, fee_ppm) AS terms,
               terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY channel_id, direction ORDER BY stated_time, payload)
                   AS changes
        FROM channel_updates
    )
)
GROUP BY channel_id, direction, version_no, disabled, expiry_delta, base_fee_msat, fee_ppm
