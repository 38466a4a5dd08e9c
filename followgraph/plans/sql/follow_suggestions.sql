-- Up to five friend-of-friend suggestions per user of the live graph.
{valid_events}
{live}
, cand AS (
  SELECT a.user1 AS u, b.user2 AS v, COUNT(*) AS score FROM live a JOIN live b ON a.user2 = b.user1
  WHERE b.user2 <> a.user1 GROUP BY 1, 2
), fresh AS (
  SELECT * FROM cand c WHERE NOT EXISTS (SELECT 1 FROM live l WHERE l.user1 = c.u AND l.user2 = c.v)
), ranked AS (
  SELECT u, v, score, row_number() OVER (PARTITION BY u ORDER BY score DESC, v) AS position FROM fresh
)
SELECT u AS userId, CAST(position AS INTEGER) AS position, v AS suggested, score FROM ranked WHERE position <= 5
