-- Onboarded users idle for the last seven days of the history.
{valid_events}
, as_of AS (SELECT MAX(ts) AS t FROM valid),
last AS (SELECT user1 AS userId, MAX(ts) AS last_active_ts FROM valid GROUP BY 1)
SELECT o.userId, o.onboarded_ts, l.last_active_ts, a.t - COALESCE(l.last_active_ts, o.onboarded_ts) AS idle_ms
FROM onboarding o CROSS JOIN as_of a LEFT JOIN last l ON o.userId = l.userId
WHERE o.onboarded_ts IS NOT NULL AND o.onboarded_ts <= a.t
  AND COALESCE(l.last_active_ts, o.onboarded_ts) < a.t - 7 * 86400000
