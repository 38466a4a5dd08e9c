-- Edge events the platform accepts: decodable, not self-directed, both users onboarded by ts.
{valid_events}
SELECT topic, "partition", "offset", arrival, data, op, user1, user2, ts FROM valid
