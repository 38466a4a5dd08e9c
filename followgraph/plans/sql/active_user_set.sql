-- Every onboarded user id: node rows and decoded signup events.
{valid_events}
SELECT userId FROM graph_nodes UNION SELECT userId FROM user_ev WHERE userId IS NOT NULL
