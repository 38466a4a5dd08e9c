-- Ordered partial counter writes applied to the stored hashes (empty fields leave values).
WITH store AS (
  SELECT key, fields['userId'] AS userId, fields['followers'] AS followers, fields['followings'] AS followings
  FROM counter_hashes WHERE starts_with(key, 'followstats:')
), w AS (
  SELECT DISTINCT write_seq, userId, followers, followings FROM counter_writes
  WHERE userId IS NOT NULL AND userId <> ''
), latest AS (
  SELECT 'followstats:' || userId AS key,
         arg_max(userId, write_seq) AS w_userId,
         arg_max(followers, write_seq) FILTER (WHERE followers IS NOT NULL AND followers <> '') AS w_followers,
         arg_max(followings, write_seq) FILTER (WHERE followings IS NOT NULL AND followings <> '') AS w_followings
  FROM w GROUP BY 1
)
SELECT COALESCE(l.key, s.key) AS key, COALESCE(l.w_userId, s.userId) AS userId,
       COALESCE(l.w_followers, s.followers) AS followers, COALESCE(l.w_followings, s.followings) AS followings
FROM store s FULL OUTER JOIN latest l ON s.key = l.key
