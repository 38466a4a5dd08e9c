-- Distinct acting users, follows and unfollows per UTC day of accepted events.
{valid_events}
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, COUNT(DISTINCT user1) AS active_users,
       COUNT(*) FILTER (WHERE op = 'follow') AS follows, COUNT(*) FILTER (WHERE op = 'unfollow') AS unfollows
FROM valid GROUP BY 1
