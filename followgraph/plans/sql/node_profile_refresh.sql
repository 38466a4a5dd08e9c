-- Node rows with the profile of their account, where it has a known city.
SELECT n.userId, CASE WHEN a.id IS NULL THEN n.cityId ELSE a.city_id END AS cityId, CASE WHEN a.id IS NULL THEN n.age ELSE a.age END AS age,
       CASE WHEN a.id IS NULL THEN n.gender ELSE a.gender END AS gender, CASE WHEN a.id IS NULL THEN n.city ELSE a.city END AS city,
       CASE WHEN a.id IS NULL THEN n.state ELSE a.state END AS state, n.ts, n.isActive, n.labels
FROM graph_nodes n LEFT JOIN (SELECT a.*, c.city, c.state FROM accounts a JOIN cities c ON a.city_id = c.city_id) a ON a.id = n.userId
