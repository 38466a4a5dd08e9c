-- Followers gained per signup week and week since onboarding.
{valid_events}
{changes}
, cohort AS (
  SELECT userId, onboarded_ts, CAST(date_trunc('week', make_timestamp(onboarded_ts * 1000)) AS DATE) AS cohort_week
  FROM onboarding WHERE onboarded_ts IS NOT NULL
)
SELECT cohort_week, CAST((c.ts - onboarded_ts) // 604800000 AS INTEGER) AS week_no,
       (SELECT COUNT(*) FROM cohort k WHERE k.cohort_week = o.cohort_week) AS users,
       COUNT(DISTINCT c.user2) AS growing_users, COUNT(*) AS gained
FROM changes c JOIN cohort o ON c.user2 = o.userId WHERE c.op = 'follow' GROUP BY 1, 2, 3
