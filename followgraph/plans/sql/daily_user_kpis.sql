-- Followers, followings, ratio and rank of every onboarded user at the end of each day with changes.
{valid_events}
{changes}
, days AS (SELECT DISTINCT CAST(make_timestamp(ts * 1000) AS DATE) AS day FROM changes
), grid AS (
  SELECT d.day, o.userId FROM days d JOIN onboarding o ON CAST(make_timestamp(o.onboarded_ts * 1000) AS DATE) <= d.day
), card AS (
  SELECT g.day, g.userId,
         (SELECT COALESCE(SUM(CASE op WHEN 'follow' THEN 1 ELSE -1 END), 0) FROM changes c
          WHERE c.user2 = g.userId AND CAST(make_timestamp(c.ts * 1000) AS DATE) <= g.day) AS followers,
         (SELECT COALESCE(SUM(CASE op WHEN 'follow' THEN 1 ELSE -1 END), 0) FROM changes c
          WHERE c.user1 = g.userId AND CAST(make_timestamp(c.ts * 1000) AS DATE) <= g.day) AS followings
  FROM grid g
)
SELECT day, userId, CAST(followers AS BIGINT) AS followers, CAST(followings AS BIGINT) AS followings,
       CASE WHEN followings = 0 THEN NULL ELSE CAST(followers AS DOUBLE) / followings END AS follower_ratio,
       CAST(rank() OVER (PARTITION BY day ORDER BY followers DESC) AS INTEGER) AS followers_rank
FROM card
