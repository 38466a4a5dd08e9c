-- Followers divided by followings for every stored counter.
WITH s AS (
  SELECT CAST(substr(key, 13) AS BIGINT) AS userId,
         COALESCE(TRY_CAST(NULLIF(regexp_extract(fields['followers'], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT), 0) AS followers,
         COALESCE(TRY_CAST(NULLIF(regexp_extract(fields['followings'], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT), 0) AS followings
  FROM counter_hashes WHERE regexp_full_match(key, 'followstats:[0-9]+')
)
SELECT userId, followers, followings,
       CASE WHEN followings = 0 THEN NULL ELSE CAST(followers AS DOUBLE) / followings END AS follower_ratio
FROM s
