, ordered_changes AS (
  SELECT *, lag(op) OVER (PARTITION BY user1, user2
                          ORDER BY ts, CASE op WHEN 'follow' THEN 0 ELSE 1 END, "partition", "offset") AS prev
  FROM valid
), changes AS (
  SELECT * FROM ordered_changes WHERE op <> COALESCE(prev, 'unfollow')
)
