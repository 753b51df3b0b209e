-- uses: stratified_split, fit_feature_columns, customer_values
SELECT customer_id, subset, churn_binary, feature_no, f.feature, coalesce(value, 0) AS value
FROM (SELECT *, unnest((SELECT list(feature_no) FROM fit_feature_columns)) AS feature_no FROM stratified_split)
JOIN fit_feature_columns f USING (feature_no)
LEFT JOIN (FROM customer_values WHERE origin = 'stored') v ON record_id = customer_id AND v.feature = f.feature
