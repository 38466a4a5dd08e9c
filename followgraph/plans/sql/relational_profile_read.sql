-- City-enriched profiles of every user who requested a signup.
SELECT a.id, a.city_id, a.age, a.gender, c.city, c.state
FROM accounts a JOIN cities c ON a.city_id = c.city_id
WHERE a.id IN (SELECT user_id FROM signup_requests WHERE user_id IS NOT NULL)
