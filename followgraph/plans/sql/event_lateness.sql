-- Arrival lateness per topic and UTC day of arrival.
{valid_events}
, timed AS (
  SELECT topic, arrival, ts FROM edges WHERE ts IS NOT NULL
  UNION ALL
  SELECT topic, arrival, ts FROM user_ev WHERE userId IS NOT NULL AND ts IS NOT NULL
), late AS (SELECT topic, CAST(arrival AS DATE) AS day, epoch_us(arrival) // 1000 - ts AS l FROM timed)
SELECT topic, day, COUNT(*) AS messages, COUNT(*) FILTER (WHERE l > 3600000) AS late_messages,
       COUNT(*) FILTER (WHERE l < 0) AS early_messages, MAX(l) AS max_lateness_ms
FROM late GROUP BY 1, 2
