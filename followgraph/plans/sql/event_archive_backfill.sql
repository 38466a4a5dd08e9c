-- Every usable message of the three topics with its parsed fields.
{valid_events}
SELECT CASE topic WHEN 'user-follow' THEN 'follow' ELSE 'unfollow' END AS kind, topic, "partition", "offset", arrival,
       CAST(arrival AS DATE) AS day, data AS raw, user1, user2, ts FROM edges
UNION ALL
SELECT 'signup', t.topic, t."partition", t."offset", t.arrival, CAST(t.arrival AS DATE), t.raw, e.userId, NULL, e.ts
FROM user_txt t LEFT JOIN user_ev e ON t."partition" = e."partition" AND t."offset" = e."offset"
