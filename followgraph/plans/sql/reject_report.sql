-- Unusable messages per topic, UTC day of arrival and reason.
{valid_events}
, blank AS (SELECT topic, "timestamp" AS arrival, 'blank' AS reason FROM msgs WHERE value IS NULL OR octet_length(value) = 0),
no_user AS (
  SELECT t.topic, t.arrival, 'no_user' AS reason FROM user_txt t
  WHERE NOT EXISTS (SELECT 1 FROM user_ev u WHERE u.userId IS NOT NULL AND u."partition" = t."partition" AND u."offset" = t."offset")
),
edge_rejects AS (
  SELECT e.topic, e.arrival,
         CASE WHEN e.user1 IS NULL OR e.user2 IS NULL OR e.ts IS NULL THEN 'undecodable'
              WHEN e.user1 = e.user2 THEN 'self' ELSE 'not_onboarded' END AS reason
  FROM edges e
  WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.topic = e.topic AND v."partition" = e."partition" AND v."offset" = e."offset")
),
all_rejects AS (SELECT * FROM blank UNION ALL SELECT * FROM no_user UNION ALL SELECT * FROM edge_rejects)
SELECT topic, CAST(timezone('UTC', arrival) AS DATE) AS day, reason, COUNT(*) AS messages FROM all_rejects GROUP BY 1, 2, 3
