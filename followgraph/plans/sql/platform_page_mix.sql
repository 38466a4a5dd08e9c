-- Hits, users and sessions per normalised platform and page type.
WITH w AS (SELECT DISTINCT * FROM web_activity)
SELECT COALESCE(lower(trim(platform)), 'unknown') AS platform, COALESCE(lower(trim(page_type)), 'unknown') AS page_type,
       COUNT(*) AS hits, COUNT(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS users,
       COUNT(DISTINCT session_id) AS sessions
FROM w GROUP BY 1, 2
