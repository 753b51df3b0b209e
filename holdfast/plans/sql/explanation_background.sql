-- uses: matrix_cells, fit_scaler
SELECT feature_no, feature, count(*)::INTEGER AS sample_size,
    CASE WHEN abs(avg(scaled)) < 1e-12 THEN 0 ELSE avg(scaled) END AS background
FROM (SELECT *, (value - scaler_mean) / scaler_std AS scaled FROM matrix_cells JOIN fit_scaler USING (feature_no, feature))
WHERE customer_id IN (SELECT customer_id FROM stratified_split WHERE subset = 'train' ORDER BY customer_id LIMIT 100)
GROUP BY feature_no, feature
