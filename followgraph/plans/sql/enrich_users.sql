-- Accounts joined to their city.
SELECT a.id, a.city_id, a.age, a.gender, c.city, c.state
FROM accounts a JOIN cities c ON a.city_id = c.city_id
