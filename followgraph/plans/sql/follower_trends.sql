-- Real followers gained and lost per followed user and UTC day, with the running total.
{valid_events}
{changes}
, daily AS (
  SELECT user2, CAST(make_timestamp(ts * 1000) AS DATE) AS day,
         COUNT(*) FILTER (WHERE op = 'follow') AS gained, COUNT(*) FILTER (WHERE op = 'unfollow') AS lost
  FROM changes GROUP BY 1, 2
)
SELECT user2, day, gained, lost, gained - lost AS net,
       CAST(SUM(gained - lost) OVER (PARTITION BY user2 ORDER BY day) AS BIGINT) AS running_total
FROM daily
