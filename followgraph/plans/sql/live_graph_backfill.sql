-- Stored edges replayed with the whole accepted history: the pairs connected at the end.
{valid_events}
{live}
SELECT user1, user2, since_ts FROM live
