-- Connections gained and later lost per followed user.
{valid_events}
{changes}
SELECT user2, COUNT(*) FILTER (WHERE op = 'follow') AS connects, COUNT(*) FILTER (WHERE op = 'unfollow') AS disconnects,
       CAST(COUNT(*) FILTER (WHERE op = 'unfollow') AS DOUBLE) / COUNT(*) FILTER (WHERE op = 'follow') AS churn_rate
FROM changes GROUP BY user2 HAVING COUNT(*) FILTER (WHERE op = 'follow') > 0
