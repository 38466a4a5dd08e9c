-- The message log without re-sent copies.
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_log),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, value ORDER BY "timestamp", "partition", "offset") AS rn
  FROM m WHERE value IS NOT NULL AND octet_length(value) > 0
)
SELECT topic, "partition", "offset", "timestamp" AS arrival, value FROM ranked WHERE rn = 1
UNION ALL
SELECT topic, "partition", "offset", "timestamp", value FROM m WHERE value IS NULL OR octet_length(value) = 0
