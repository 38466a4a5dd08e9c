-- Every message of every topic as text with its log position.
SELECT DISTINCT topic, "partition", "offset", "timestamp" AS arrival, decode(value) AS payload FROM topic_log
