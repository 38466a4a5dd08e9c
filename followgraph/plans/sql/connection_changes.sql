-- Accepted events that connect or disconnect a pair, replayed from an empty graph.
{valid_events}
{changes}
SELECT topic, "partition", "offset", op, user1, user2, ts FROM changes
