-- uses: outcomes, class_scores
WITH ranked AS (
    SELECT model_name, actual,
        rank() OVER (PARTITION BY model_name ORDER BY score) + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank
    FROM outcomes
), areas AS (
    SELECT model_name,
        (sum(mid_rank * actual) - sum(actual) * (sum(actual) + 1) / 2) / nullif(sum(actual) * sum(1 - actual), 0) AS roc_auc
    FROM ranked GROUP BY model_name
), accuracies AS (
    SELECT model_name, coalesce(sum(hits) / nullif(sum(support), 0), 0) AS accuracy FROM class_scores GROUP BY model_name
)
SELECT model_name, accuracy, precision_score, recall_score, f1_score, roc_auc,
    (row_number() OVER (ORDER BY f1_score DESC, model_name))::INTEGER AS f1_rank
FROM class_scores JOIN accuracies USING (model_name) LEFT JOIN areas USING (model_name)
WHERE class = 1
