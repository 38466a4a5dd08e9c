-- Messages stored at two or more positions of one topic with identical bytes.
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_log
  WHERE value IS NOT NULL AND octet_length(value) > 0
)
SELECT topic, decode(value) AS payload, COUNT(*) AS copies, MIN("timestamp") AS first_arrival,
       MAX("timestamp") AS last_arrival
FROM m GROUP BY topic, value HAVING COUNT(*) >= 2
