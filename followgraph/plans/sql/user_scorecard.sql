-- Followers, followings, ratio and rank in the live graph for every onboarded user.
{valid_events}
{live}
, fr AS (SELECT user2 AS userId, COUNT(*) AS n FROM live GROUP BY 1),
fg AS (SELECT user1 AS userId, COUNT(*) AS n FROM live GROUP BY 1),
card AS (
  SELECT o.userId, o.onboarded_ts, COALESCE(fr.n, 0) AS followers, COALESCE(fg.n, 0) AS followings
  FROM onboarding o LEFT JOIN fr ON o.userId = fr.userId LEFT JOIN fg ON o.userId = fg.userId
)
SELECT userId, onboarded_ts, CAST(followers AS BIGINT) AS followers, CAST(followings AS BIGINT) AS followings,
       CASE WHEN followings = 0 THEN NULL ELSE CAST(followers AS DOUBLE) / followings END AS follower_ratio,
       CAST(rank() OVER (ORDER BY followers DESC) AS INTEGER) AS followers_rank
FROM card
