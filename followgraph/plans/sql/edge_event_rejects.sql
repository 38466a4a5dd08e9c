-- Edge events that are not accepted, with the first reason that applies.
{valid_events}
SELECT e.topic, e."partition", e."offset", e.arrival, e.data, op, user1, user2, ts,
       CASE WHEN user1 IS NULL OR user2 IS NULL OR ts IS NULL THEN 'undecodable' WHEN user1 = user2 THEN 'self' ELSE 'not_onboarded' END AS reason
FROM edges e WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.topic = e.topic AND v."partition" = e."partition" AND v."offset" = e."offset")
