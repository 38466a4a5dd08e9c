-- Follow deltas added to the stored counters; users whose counters changed.
WITH deltas AS (
WITH ev AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM topic_log WHERE topic = 'user-follow'
), p AS (
  SELECT string_split(decode(value), '|') AS p FROM ev WHERE value IS NOT NULL AND decode(value) <> ''
), d AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(p[1], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS user1,
         TRY_CAST(NULLIF(regexp_extract(p[2], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS user2
  FROM p
), ok AS (SELECT * FROM d WHERE user1 IS NOT NULL AND user2 IS NOT NULL),
fg AS (SELECT user1 AS userId, COUNT(*) AS n FROM ok GROUP BY 1),
fr AS (SELECT user2 AS userId, COUNT(*) AS n FROM ok GROUP BY 1)
SELECT COALESCE(fr.userId, fg.userId) AS userId,
       CAST(COALESCE(fr.n, 0) AS BIGINT) AS followers, CAST(COALESCE(fg.n, 0) AS BIGINT) AS followings
FROM fr FULL OUTER JOIN fg ON fr.userId = fg.userId
),
stats AS (
SELECT CAST(substr(key, 13) AS BIGINT) AS userId,
       COALESCE(TRY_CAST(NULLIF(regexp_extract(fields['followers'], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT), 0) AS followers,
       COALESCE(TRY_CAST(NULLIF(regexp_extract(fields['followings'], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT), 0) AS followings
FROM counter_hashes
WHERE regexp_full_match(key, 'followstats:[0-9]+')
),
m AS (
  SELECT d.userId, COALESCE(s.followers, 0) AS sf, COALESCE(s.followings, 0) AS sg,
         COALESCE(s.followers, 0) + d.followers AS nf, COALESCE(s.followings, 0) + d.followings AS ng
  FROM deltas d LEFT JOIN stats s ON d.userId = s.userId
)
SELECT userId, nf AS followers, ng AS followings FROM m WHERE nf <> sf OR ng <> sg
