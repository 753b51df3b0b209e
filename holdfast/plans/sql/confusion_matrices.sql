-- uses: outcomes
SELECT model_name, actual, predicted, count(customer_id) AS customer_count
FROM (SELECT model_name, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM saved_models)
LEFT JOIN outcomes USING (model_name, actual, predicted)
GROUP BY ALL
