-- Accepted edge events rendered as user1|user2|ts messages routed to their topic.
{valid_events}
SELECT topic, "partition", "offset", CASE op WHEN 'follow' THEN 'user-follow' ELSE 'user-unfollow' END AS target_topic,
       CAST(user1 AS VARCHAR) || '|' || CAST(user2 AS VARCHAR) || '|' || CAST(ts AS VARCHAR) AS message
FROM valid
