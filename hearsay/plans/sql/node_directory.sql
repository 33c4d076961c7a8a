SELECT node_id, announcements, stated_time, colour,
       try(decode(unhex(regexp_replace(alias_hex, '(00)+$', '')))) AS alias,
       (SELECT count(DISTINCT channel_id) FROM channel_announcements WHERE node_id IN (node_1, node_2)) AS channels
FROM (
    SELECT *, count(*) OVER (PARTITION BY node_id) AS announcements
    FROM node_announcements QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY stated_time DESC, payload DESC) = 1
)
