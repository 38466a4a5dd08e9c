, start_edges AS (
  SELECT user1, user2, MIN(since_ts) AS since_ts FROM graph_edges WHERE user1 <> user2 GROUP BY user1, user2
), ordered_live AS (
  SELECT v.*, (s.user1 IS NOT NULL) AS started,
         lag(op) OVER (PARTITION BY v.user1, v.user2
                       ORDER BY ts, CASE op WHEN 'follow' THEN 0 ELSE 1 END, "partition", "offset") AS prev
  FROM valid v LEFT JOIN start_edges s ON v.user1 = s.user1 AND v.user2 = s.user2
), live_changes AS (
  SELECT * FROM ordered_live WHERE op <> COALESCE(prev, CASE WHEN started THEN 'follow' ELSE 'unfollow' END)
), last_change AS (
  SELECT user1, user2, arg_max(op, (ts, CASE op WHEN 'follow' THEN 0 ELSE 1 END, "partition", "offset")) AS op,
         arg_max(ts, (ts, CASE op WHEN 'follow' THEN 0 ELSE 1 END, "partition", "offset")) AS ts
  FROM live_changes GROUP BY user1, user2
), live AS (
  SELECT user1, user2, ts AS since_ts FROM last_change WHERE op = 'follow'
  UNION ALL
  SELECT s.user1, s.user2, s.since_ts FROM start_edges s
  WHERE NOT EXISTS (SELECT 1 FROM last_change c WHERE c.user1 = s.user1 AND c.user2 = s.user2)
)
