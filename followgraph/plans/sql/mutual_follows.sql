-- Pairs following each other in the live graph.
{valid_events}
{live}
SELECT a.user1 AS user_a, a.user2 AS user_b, greatest(a.since_ts, b.since_ts) AS mutual_since
FROM live a JOIN live b ON a.user1 = b.user2 AND a.user2 = b.user1 WHERE a.user1 < a.user2
