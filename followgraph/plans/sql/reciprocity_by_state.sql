-- Live follows between the states of their users, and the share that is returned.
{valid_events}
{live}
, st AS (SELECT a.id, c.state FROM accounts a JOIN cities c ON a.city_id = c.city_id WHERE c.state IS NOT NULL)
SELECT s1.state AS from_state, s2.state AS to_state, COUNT(*) AS edges, COUNT(r.user1) AS returned,
       CAST(COUNT(r.user1) AS DOUBLE) / COUNT(*) AS reciprocity
FROM live e
JOIN st s1 ON e.user1 = s1.id JOIN st s2 ON e.user2 = s2.id
LEFT JOIN live r ON r.user1 = e.user2 AND r.user2 = e.user1
GROUP BY 1, 2
