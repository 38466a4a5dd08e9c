-- One summary row per clickstream session.
WITH w AS (SELECT DISTINCT * FROM web_activity WHERE session_id IS NOT NULL),
t AS (
  SELECT session_id, CASE WHEN user_id <> '' THEN user_id END AS uid,
         CASE WHEN regexp_full_match(trim(ts), '[0-9]+') THEN TRY_CAST(trim(ts) AS BIGINT)
              ELSE epoch_us(TRY_CAST(trim(ts) AS TIMESTAMPTZ)) // 1000 END AS ms,
         CASE WHEN regexp_full_match(cart_amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(cart_amount AS DECIMAL(18, 2)) END AS amt,
         lower(trim(platform)) AS p
  FROM w
)
SELECT session_id, MIN(uid) AS user_id, MIN(ms) AS start_ms, MAX(ms) AS end_ms, COUNT(*) AS hits,
       CAST(SUM(amt) AS DECIMAL(18, 2)) AS cart_total, COUNT(DISTINCT p) AS platforms
FROM t GROUP BY session_id
