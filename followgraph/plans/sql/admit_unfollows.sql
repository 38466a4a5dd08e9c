-- Accepted unfollows flagged by whether they remove a stored follow.
{valid_events}
, unf AS (
  SELECT v.*, EXISTS (SELECT 1 FROM graph_edges g WHERE g.user1 = v.user1 AND g.user2 = v.user2) AS connected,
         row_number() OVER (PARTITION BY user1, user2 ORDER BY ts, "partition", "offset") AS rn
  FROM valid v WHERE op = 'unfollow'
)
SELECT topic, "partition", "offset", user1, user2, ts, (connected AND rn = 1) AS accepted FROM unf
