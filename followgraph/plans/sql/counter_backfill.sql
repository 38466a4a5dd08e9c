-- Stored counters replayed with the whole accepted history, every step floored at zero.
{valid_events}
, stats AS (
  SELECT CAST(substr(key, 13) AS BIGINT) AS userId,
         greatest(COALESCE(TRY_CAST(NULLIF(regexp_extract(fields['followers'], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT), 0), 0) AS followers,
         greatest(COALESCE(TRY_CAST(NULLIF(regexp_extract(fields['followings'], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT), 0), 0) AS followings
  FROM counter_hashes WHERE regexp_full_match(key, 'followstats:[0-9]+')
), steps AS (
  SELECT user1 AS userId, 'followings' AS side, 1 AS k0, ts, CASE op WHEN 'follow' THEN 0 ELSE 1 END AS r,
         "partition" AS p, "offset" AS o, CASE op WHEN 'follow' THEN 1 ELSE -1 END AS d FROM valid
  UNION ALL
  SELECT user2, 'followers', 1, ts, CASE op WHEN 'follow' THEN 0 ELSE 1 END, "partition", "offset",
         CASE op WHEN 'follow' THEN 1 ELSE -1 END FROM valid
  UNION ALL
  SELECT userId, 'followers', 0, 0, 0, 0, 0, followers FROM stats
  UNION ALL
  SELECT userId, 'followings', 0, 0, 0, 0, 0, followings FROM stats
), runs AS (
  SELECT userId, side, d, SUM(d) OVER (PARTITION BY userId, side ORDER BY k0, ts, r, p, o
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM steps
), final AS (
  SELECT userId, side, SUM(d) - least(0, MIN(run)) AS v FROM runs GROUP BY userId, side
)
SELECT userId,
       CAST(COALESCE(MAX(CASE WHEN side = 'followers' THEN v END), 0) AS BIGINT) AS followers,
       CAST(COALESCE(MAX(CASE WHEN side = 'followings' THEN v END), 0) AS BIGINT) AS followings
FROM final GROUP BY userId
