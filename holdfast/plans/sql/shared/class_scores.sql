-- uses: outcomes
SELECT model_name, class, count(*) FILTER (actual = class) AS support,
    count(*) FILTER (actual = class AND predicted = class) AS hits,
    coalesce(hits / nullif(count(*) FILTER (predicted = class), 0), 0) AS precision_score,
    coalesce(hits / nullif(support, 0), 0) AS recall_score,
    coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
FROM (SELECT model_name, unnest([0, 1]) AS class FROM saved_models) LEFT JOIN outcomes USING (model_name)
GROUP BY model_name, class
