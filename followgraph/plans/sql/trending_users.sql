-- Per day, the ten users with the largest positive net follower gain.
{valid_events}
{changes}
, daily AS (
  SELECT user2, CAST(make_timestamp(ts * 1000) AS DATE) AS day,
         COUNT(*) FILTER (WHERE op = 'follow') - COUNT(*) FILTER (WHERE op = 'unfollow') AS net
  FROM changes GROUP BY 1, 2
), ranked AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY net DESC, user2) AS INTEGER) AS position, user2, net
  FROM daily WHERE net > 0
)
SELECT * FROM ranked WHERE position <= 10
