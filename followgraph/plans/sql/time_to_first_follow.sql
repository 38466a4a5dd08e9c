-- Delay from onboarding to the first accepted follow.
{valid_events}
, first_follow AS (SELECT user1 AS userId, MIN(ts) AS first_follow_ts FROM valid WHERE op = 'follow' GROUP BY 1)
SELECT o.userId, o.onboarded_ts, f.first_follow_ts, f.first_follow_ts - o.onboarded_ts AS delay_ms
FROM onboarding o JOIN first_follow f ON o.userId = f.userId WHERE o.onboarded_ts IS NOT NULL
