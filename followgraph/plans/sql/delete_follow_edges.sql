-- Stored edges without the pairs that have an accepted unfollow.
{valid_events}
SELECT g.* FROM graph_edges g
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.op = 'unfollow' AND v.user1 = g.user1 AND v.user2 = g.user2)
