SELECT channel_id, count(*) AS updates, count(DISTINCT direction)::INT AS directions,
       min(stated_time) AS first_stated_time, max(stated_time) AS last_stated_time
FROM channel_updates ANTI JOIN channel_announcements USING (channel_id) GROUP BY channel_id
