-- Checkout hits, sessions and cart total per partner and day.
WITH w AS (SELECT DISTINCT * FROM web_activity)
SELECT partner_id, message_date, COUNT(*) AS checkouts, COUNT(DISTINCT session_id) AS sessions,
       CAST(SUM(CASE WHEN regexp_full_match(cart_amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(cart_amount AS DECIMAL(18, 2)) END)
            AS DECIMAL(18, 2)) AS cart_total
FROM w WHERE lower(trim(page_type)) = 'checkout'
GROUP BY partner_id, message_date
