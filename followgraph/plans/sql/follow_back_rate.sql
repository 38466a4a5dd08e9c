-- Share of each user's followers the user follows back.
{valid_events}
{live}
SELECT e.user2 AS userId, COUNT(*) AS followers, COUNT(r.user1) AS followed_back,
       CAST(COUNT(r.user1) AS DOUBLE) / COUNT(*) AS follow_back_rate
FROM live e LEFT JOIN live r ON r.user1 = e.user2 AND r.user2 = e.user1
GROUP BY e.user2
