-- Top ten users by stored followers; ties share a rank, the cut is decided by id.
WITH s AS (
  SELECT CAST(substr(key, 13) AS BIGINT) AS userId,
         COALESCE(TRY_CAST(NULLIF(regexp_extract(fields['followers'], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT), 0) AS followers
  FROM counter_hashes WHERE regexp_full_match(key, 'followstats:[0-9]+')
), r AS (
  SELECT userId, followers, CAST(rank() OVER (ORDER BY followers DESC) AS INTEGER) AS rank,
         row_number() OVER (ORDER BY followers DESC, userId) AS pos
  FROM s
)
SELECT userId, followers, rank FROM r WHERE pos <= 10
