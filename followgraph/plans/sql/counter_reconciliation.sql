-- Stored counters that differ from the degrees of the live graph.
{valid_events}
{live}
, stats AS (
  SELECT CAST(substr(key, 13) AS BIGINT) AS userId,
         COALESCE(TRY_CAST(NULLIF(regexp_extract(fields['followers'], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT), 0) AS followers,
         COALESCE(TRY_CAST(NULLIF(regexp_extract(fields['followings'], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT), 0) AS followings
  FROM counter_hashes WHERE regexp_full_match(key, 'followstats:[0-9]+')
)
, g AS (
  SELECT userId, SUM(fr) AS fr, SUM(fg) AS fg FROM (SELECT user2 AS userId, 1 AS fr, 0 AS fg FROM live UNION ALL SELECT user1, 0, 1 FROM live) GROUP BY userId
), j AS (
  SELECT COALESCE(s.userId, g.userId) AS userId, COALESCE(s.followers, 0) AS stored_followers, COALESCE(s.followings, 0) AS stored_followings,
         CAST(COALESCE(g.fr, 0) AS BIGINT) AS graph_followers, CAST(COALESCE(g.fg, 0) AS BIGINT) AS graph_followings
  FROM stats s FULL JOIN g ON s.userId = g.userId
)
SELECT * FROM j WHERE stored_followers <> graph_followers OR stored_followings <> graph_followings
