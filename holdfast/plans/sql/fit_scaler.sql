-- uses: matrix_cells
SELECT feature_no, feature, CASE WHEN min(value) = max(value) THEN min(value) ELSE favg(value) END AS scaler_mean,
    CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS scaler_std
FROM matrix_cells
WHERE subset = 'train'
GROUP BY feature_no, feature
