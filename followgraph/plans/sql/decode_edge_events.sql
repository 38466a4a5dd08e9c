-- Follow and unfollow messages decoded into typed edge events, one row per log position.
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_log
  WHERE topic IN ('user-follow', 'user-unfollow')
), txt AS (
  SELECT topic, "partition", "offset", "timestamp" AS arrival, decode(value) AS data FROM msgs
  WHERE value IS NOT NULL AND decode(value) <> ''
), parts AS (
  SELECT *, string_split(data, '|') AS p FROM txt
)
SELECT topic, "partition", "offset", arrival, data,
       CASE topic WHEN 'user-follow' THEN 'follow' ELSE 'unfollow' END AS op,
       TRY_CAST(NULLIF(regexp_extract(p[1], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS user1,
       TRY_CAST(NULLIF(regexp_extract(p[2], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS user2,
       TRY_CAST(NULLIF(regexp_extract(p[3], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts
FROM parts
