WITH ends AS (
    SELECT channel_id, arg_max([node_1, node_2], payload) AS nodes FROM channel_announcements GROUP BY channel_id
), policies AS (
    SELECT channel_id, nodes, disabled, fee_ppm, stated_time // 86400 + age AS day
    FROM channel_updates JOIN ends USING (channel_id), range(14) AS ages(age)
    QUALIFY row_number() OVER (PARTITION BY channel_id, direction, day ORDER BY stated_time DESC, payload DESC) = 1
), days AS (
    SELECT day, list(DISTINCT channel_id) AS channels, len(list_distinct(flatten(list(nodes)))) AS nodes,
           list(fee_ppm ORDER BY fee_ppm) FILTER (NOT disabled) AS fees
    FROM policies GROUP BY day
), compared AS (
    SELECT *, coalesce(len(list_intersect(channels, before)), 0) AS stayed
    FROM days FULL JOIN (SELECT day + 1 AS day, channels AS before FROM days) USING (day)
)
SELECT DATE '1970-01-01' + day::INT AS network_day,
       coalesce(len(channels), 0) AS live_channels,
       coalesce(nodes, 0) AS live_nodes,
       live_channels - stayed AS appeared,
       coalesce(len(before), 0) - stayed AS lapsed,
       coalesce(len(fees), 0) AS enabled_directions,
       fees[(len(fees) + 1) // 2] AS median_fee_ppm
FROM compared
