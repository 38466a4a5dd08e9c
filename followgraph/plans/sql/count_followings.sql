-- Follow events per following user, repeats included.
WITH ev AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM topic_log WHERE topic = 'user-follow'
), d AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(string_split(decode(value), '|')[1], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS user1
  FROM ev WHERE value IS NOT NULL AND decode(value) <> ''
)
SELECT user1, COUNT(*) AS followings FROM d WHERE user1 IS NOT NULL GROUP BY user1
