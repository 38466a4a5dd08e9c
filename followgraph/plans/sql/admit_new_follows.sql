-- The first accepted follow of each pair not yet connected in the graph store.
{valid_events}
, fresh AS (
  SELECT * FROM valid v WHERE op = 'follow'
    AND NOT EXISTS (SELECT 1 FROM graph_edges g WHERE g.user1 = v.user1 AND g.user2 = v.user2)
), ranked AS (SELECT *, row_number() OVER (PARTITION BY user1, user2 ORDER BY ts, "partition", "offset") AS rn FROM fresh)
SELECT topic, "partition", "offset", user1, user2, ts FROM ranked WHERE rn = 1
