-- Live edges between the states of their users.
{valid_events}
{live}
, st AS (SELECT a.id, c.state FROM accounts a JOIN cities c ON a.city_id = c.city_id WHERE c.state IS NOT NULL)
SELECT s1.state AS from_state, s2.state AS to_state, COUNT(*) AS edges
FROM live e JOIN st s1 ON e.user1 = s1.id JOIN st s2 ON e.user2 = s2.id
GROUP BY 1, 2
