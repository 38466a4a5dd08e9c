-- Real connection changes with both users' places.
{valid_events}
{changes}
, place AS (SELECT a.id, c.city, c.state FROM accounts a JOIN cities c ON a.city_id = c.city_id)
SELECT topic, "partition", "offset", op, user1, p1.city AS city1, p1.state AS state1, user2, p2.city AS city2, p2.state AS state2, ts
FROM changes LEFT JOIN place p1 ON p1.id = user1 LEFT JOIN place p2 ON p2.id = user2
