SELECT arrival_day, (row_number() OVER (PARTITION BY arrival_day ORDER BY count(*) DESC, channel_id))::INT AS day_rank,
       channel_id, count(*) AS deliveries, count(DISTINCT payload) AS distinct_updates,
       count(*) / sum(count(*)) OVER (PARTITION BY arrival_day) AS day_share
FROM messages JOIN channel_updates USING (payload)
GROUP BY arrival_day, channel_id QUALIFY day_rank <= 10
