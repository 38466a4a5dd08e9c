-- Sessions per partner that reach the cart and then the checkout.
WITH w AS (
  SELECT DISTINCT partner_id, session_id, lower(trim(page_type)) AS page,
         CASE WHEN regexp_full_match(trim(ts), '[0-9]+') THEN TRY_CAST(trim(ts) AS BIGINT)
              ELSE epoch_us(TRY_CAST(trim(ts) AS TIMESTAMPTZ)) // 1000 END AS ms
  FROM web_activity WHERE partner_id IS NOT NULL AND session_id IS NOT NULL
), s AS (SELECT DISTINCT partner_id, session_id FROM w
), f AS (
  SELECT partner_id, EXISTS (SELECT 1 FROM w WHERE w.partner_id = s.partner_id AND w.session_id = s.session_id AND page = 'cart') AS cart,
         EXISTS (SELECT 1 FROM w a JOIN w b ON a.partner_id = b.partner_id AND a.session_id = b.session_id AND a.page = 'cart' AND b.page = 'checkout' AND b.ms > a.ms
                 WHERE a.partner_id = s.partner_id AND a.session_id = s.session_id) AS checkout
  FROM s
)
SELECT partner_id, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE cart) AS cart_sessions, COUNT(*) FILTER (WHERE checkout) AS checkout_sessions,
       COUNT(*) FILTER (WHERE cart) / CAST(COUNT(*) AS DOUBLE) AS cart_rate,
       COUNT(*) FILTER (WHERE checkout) / NULLIF(CAST(COUNT(*) FILTER (WHERE cart) AS DOUBLE), 0) AS checkout_rate
FROM f GROUP BY partner_id
