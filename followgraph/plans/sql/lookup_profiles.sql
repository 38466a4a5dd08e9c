-- A user-event record for each requested id; placeholders on a missed lookup.
WITH ids AS (
  SELECT user_id, MIN(ts) AS ts FROM signup_requests WHERE user_id IS NOT NULL GROUP BY user_id
), prof AS (
  SELECT a.id, a.city_id, a.age, a.gender, c.city, c.state FROM accounts a JOIN cities c ON a.city_id = c.city_id
)
SELECT i.user_id AS userId,
       CAST(CASE WHEN p.id IS NULL THEN -1 ELSE p.city_id END AS INTEGER) AS cityId,
       CAST(CASE WHEN p.id IS NULL THEN -1 ELSE p.age END AS INTEGER) AS age,
       p.gender, p.city, p.state, i.ts, TRUE AS isActive
FROM ids i LEFT JOIN prof p ON i.user_id = p.id
