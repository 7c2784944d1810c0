-- Per forest version: trees, nodes, leaves and the longest root-to-leaf path.
WITH RECURSIVE t AS (SELECT * FROM forest_trees),
d(model_version, tree_id, node, depth) AS (
  SELECT model_version, tree_id, 0, 0 FROM t
  UNION ALL
  SELECT d.model_version, d.tree_id, c.child, d.depth + 1
  FROM d JOIN t USING (model_version, tree_id)
  CROSS JOIN (SELECT unnest([t.left_child[d.node + 1], t.right_child[d.node + 1]]) AS child) c
  WHERE t.left_child[d.node + 1] <> -1
),
depths AS (SELECT model_version, max(depth) AS max_depth FROM d GROUP BY model_version),
sizes AS (
  SELECT model_version, count(*) AS trees, sum(len(left_child)) AS nodes,
         sum(len(list_filter(left_child, lambda c: c = -1))) AS leaves
  FROM t GROUP BY model_version
)
SELECT model_version, trees, nodes::BIGINT AS nodes, leaves::BIGINT AS leaves, max_depth::INTEGER AS max_depth
FROM sizes JOIN depths USING (model_version)
