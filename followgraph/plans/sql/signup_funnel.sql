-- Signup requests per UTC day, followed through admission and profile lookup.
WITH req AS (
  SELECT DISTINCT request_id, user_id, ts FROM signup_requests WHERE ts IS NOT NULL
), per_day AS (
  SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, COUNT(*) AS requests, COUNT(DISTINCT user_id) AS users
  FROM req GROUP BY 1
), cand AS (
  SELECT * FROM req WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT userId FROM graph_nodes WHERE userId IS NOT NULL)
), admitted AS (
  SELECT user_id, MIN(ts) AS ts FROM cand GROUP BY user_id
), hits AS (
  SELECT a.id FROM accounts a JOIN cities c ON a.city_id = c.city_id
), adm AS (
  SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, COUNT(*) AS admitted,
         COUNT(*) FILTER (WHERE user_id IN (SELECT id FROM hits)) AS profile_hits
  FROM admitted GROUP BY 1
)
SELECT p.day, p.requests, p.users, CAST(COALESCE(a.admitted, 0) AS BIGINT) AS admitted,
       CAST(COALESCE(a.profile_hits, 0) AS BIGINT) AS profile_hits
FROM per_day p LEFT JOIN adm a ON p.day = a.day
