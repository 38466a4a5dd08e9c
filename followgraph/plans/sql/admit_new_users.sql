-- Each requested id not yet active, once, with its first request.
WITH r AS (
  SELECT DISTINCT request_id, user_id, ts FROM signup_requests
  WHERE user_id IS NOT NULL AND ts IS NOT NULL
    AND user_id NOT IN (SELECT userId FROM graph_nodes WHERE userId IS NOT NULL)
)
SELECT user_id, arg_min(request_id, (ts, request_id)) AS request_id, MIN(ts) AS ts
FROM r GROUP BY user_id
