-- uses: class_scores
SELECT model_name, ['No Churn', 'Churn'][class + 1] AS line_name, precision_score, recall_score, f1_score, support
FROM class_scores
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, coalesce(sum(hits) / nullif(sum(support), 0), 0), sum(support)::BIGINT
FROM class_scores GROUP BY model_name
UNION ALL
SELECT model_name, 'macro avg', avg(COLUMNS('_score$')), sum(support)::BIGINT
FROM class_scores GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', coalesce(sum(COLUMNS('_score$') * support) / nullif(sum(support), 0), 0), sum(support)::BIGINT
FROM class_scores GROUP BY model_name
