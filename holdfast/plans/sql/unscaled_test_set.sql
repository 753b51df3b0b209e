-- uses: matrix_cells
SELECT customer_id, churn_binary, list(value ORDER BY feature_no) AS features
FROM matrix_cells
WHERE subset = 'test'
GROUP BY customer_id, churn_binary
