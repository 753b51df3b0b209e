-- uses: customer_records, customer_values
SELECT origin, record_id, m.*, coalesce(value, 0) AS value, (coalesce(value, 0) - scaler_mean) / scaler_std AS scaled
FROM (SELECT origin, record_id, unnest((SELECT list(feature) FROM model_features)) AS feature FROM customer_records)
JOIN model_features m USING (feature)
LEFT JOIN customer_values USING (origin, record_id, feature)
