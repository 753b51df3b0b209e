-- uses: scaled_inputs, logistic_scores
WITH RECURSIVE tree_nodes AS (
    SELECT tree_id, model_name, generate_subscripts(nodes, 1) - 1 AS node_no, unnest(nodes, recursive := true) FROM model_trees
), walk (customer_id, tree_id, node_no) AS (
    SELECT record_id, unnest((SELECT list(tree_id) FROM model_trees)), 0 FROM logistic_scores WHERE origin = 'stored'
    UNION ALL
    SELECT customer_id, tree_id, CASE WHEN scaled <= threshold THEN left_node ELSE right_node END
    FROM walk JOIN tree_nodes n USING (tree_id, node_no)
    JOIN scaled_inputs i ON origin = 'stored' AND record_id = customer_id AND i.feature = n.feature
), scores AS (
    SELECT model_name, customer_id,
        CASE model_name WHEN 'forest' THEN avg(leaf_value) ELSE 1 / (1 + exp(-intercept - sum(leaf_value))) END AS p
    FROM walk JOIN tree_nodes USING (tree_id, node_no) JOIN saved_models USING (model_name)
    GROUP BY model_name, customer_id, intercept
    UNION ALL SELECT 'logistic', record_id, p FROM logistic_scores WHERE origin = 'stored'
)
SELECT model_name, customer_id, p AS churn_probability, (p > 0.5)::INTEGER AS predicted,
    CASE WHEN p >= 0.66 THEN 'High' WHEN p >= 0.33 THEN 'Medium' ELSE 'Low' END AS risk_level
FROM scores
