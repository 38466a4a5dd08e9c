-- Node rows carrying the ActiveUsers label.
SELECT * FROM graph_nodes WHERE list_contains(labels, 'ActiveUsers')
