-- Defect counts of the graph store, one row per check.
SELECT 'self_edge' AS "check", CAST(COUNT(*) AS BIGINT) AS "rows" FROM graph_edges WHERE user1 = user2
UNION ALL
SELECT 'dangling_edge', CAST(COUNT(*) AS BIGINT) FROM graph_edges
WHERE user1 NOT IN (SELECT userId FROM graph_nodes) OR user2 NOT IN (SELECT userId FROM graph_nodes)
UNION ALL
SELECT 'parallel_pair', CAST(COUNT(*) AS BIGINT) FROM (
  SELECT user1, user2 FROM graph_edges GROUP BY 1, 2 HAVING COUNT(DISTINCT since_ts) > 1)
UNION ALL
SELECT 'repeated_edge_row', CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) FROM (
  SELECT COUNT(*) AS n FROM graph_edges GROUP BY user1, user2, since_ts)
UNION ALL
SELECT 'duplicate_node', CAST(COUNT(*) AS BIGINT) FROM (
  SELECT userId FROM graph_nodes GROUP BY 1 HAVING COUNT(*) > 1)
