-- Follow events per followed user, repeats included.
WITH ev AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM topic_log WHERE topic = 'user-follow'
), d AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(string_split(decode(value), '|')[2], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS user2
  FROM ev WHERE value IS NOT NULL AND decode(value) <> ''
)
SELECT user2, COUNT(*) AS followers FROM d WHERE user2 IS NOT NULL GROUP BY user2
