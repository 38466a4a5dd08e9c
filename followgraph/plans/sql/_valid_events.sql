WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_log
), edge_txt AS (
  SELECT topic, "partition", "offset", "timestamp" AS arrival, decode(value) AS data FROM msgs
  WHERE topic IN ('user-follow', 'user-unfollow') AND value IS NOT NULL AND decode(value) <> ''
), edges AS (
  SELECT topic, "partition", "offset", arrival, data,
         CASE topic WHEN 'user-follow' THEN 'follow' ELSE 'unfollow' END AS op,
         TRY_CAST(NULLIF(regexp_extract(string_split(data, '|')[1], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS user1,
         TRY_CAST(NULLIF(regexp_extract(string_split(data, '|')[2], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS user2,
         TRY_CAST(NULLIF(regexp_extract(string_split(data, '|')[3], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts
  FROM edge_txt
), user_txt AS (
  SELECT topic, "partition", "offset", "timestamp" AS arrival, decode(value) AS raw FROM msgs
  WHERE topic = 'user-signups' AND value IS NOT NULL AND decode(value) <> ''
), user_ok AS (
  SELECT topic, "partition", "offset", arrival, raw FROM user_txt WHERE json_valid(raw) AND json_type(raw) = 'OBJECT'
), user_ev AS (
  SELECT topic, "partition", "offset", arrival,
         CASE WHEN json_type(raw, '$.userId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(raw, '$.userId') AS BIGINT) END AS userId,
         CASE WHEN json_type(raw, '$.ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(raw, '$.ts') AS BIGINT) END AS ts
  FROM user_ok
), onboarding AS (
  SELECT userId, MIN(ts) AS onboarded_ts FROM (
    SELECT userId, ts FROM graph_nodes UNION ALL SELECT userId, ts FROM user_ev WHERE userId IS NOT NULL)
  GROUP BY userId
), valid AS (
  SELECT e.* FROM edges e
  JOIN onboarding o1 ON e.user1 = o1.userId
  JOIN onboarding o2 ON e.user2 = o2.userId
  WHERE e.user1 IS NOT NULL AND e.user2 IS NOT NULL AND e.ts IS NOT NULL AND e.user1 <> e.user2
    AND o1.onboarded_ts <= e.ts AND o2.onboarded_ts <= e.ts
)
