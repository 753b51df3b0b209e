-- uses: matrix_cells, fit_scaler
SELECT customer_id, subset, churn_binary, list((value - scaler_mean) / scaler_std ORDER BY feature_no) AS features
FROM matrix_cells JOIN fit_scaler USING (feature_no)
GROUP BY customer_id, subset, churn_binary
