-- Nodes created by onboarding, edges created and deleted by the replay from the stored graph.
{valid_events}
{live}
, new_nodes AS (SELECT DISTINCT userId FROM user_ev WHERE userId IS NOT NULL AND userId NOT IN (SELECT userId FROM graph_nodes))
SELECT (SELECT COUNT(*) FROM new_nodes) AS nodes_created,
       (SELECT COUNT(*) FROM live_changes WHERE op = 'follow') AS edges_created,
       (SELECT COUNT(*) FROM live_changes WHERE op = 'unfollow') AS edges_deleted
