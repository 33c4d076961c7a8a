WITH RECURSIVE
arcs AS (
    SELECT DISTINCT unnest([node_1, node_2]) AS node_id, unnest([node_2, node_1]) AS neighbour
    FROM channel_announcements JOIN stored USING (payload) WHERE node_1 != node_2
),
reached AS (
    SELECT node_id, node_id AS origin FROM arcs
    UNION
    SELECT neighbour, origin FROM reached JOIN arcs USING (node_id) WHERE origin < neighbour
)
SELECT node_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_nodes, neighbours
FROM (SELECT node_id, min(origin) AS component_id FROM reached GROUP BY node_id)
JOIN (SELECT node_id, count(*) AS neighbours FROM arcs GROUP BY node_id) USING (node_id)
