-- Onboarded users by their number of followers in the live graph.
{valid_events}
{live}
, card AS (SELECT o.userId, COUNT(l.user2) AS followers FROM onboarding o LEFT JOIN live l ON l.user2 = o.userId GROUP BY o.userId)
SELECT followers, COUNT(*) AS users, COUNT(*) / CAST((SELECT COUNT(*) FROM card) AS DOUBLE) AS share FROM card GROUP BY followers
