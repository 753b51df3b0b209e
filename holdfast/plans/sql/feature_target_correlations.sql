-- uses: matrix_cells
WITH found AS (
    SELECT feature_no,
        CASE WHEN min(value) < max(value) AND min(churn_binary) < max(churn_binary) THEN corr(value, churn_binary) END AS correlation
    FROM matrix_cells GROUP BY feature_no
)
SELECT feature, correlation,
    (row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature_no))::INTEGER AS strength_rank
FROM fit_feature_columns LEFT JOIN found USING (feature_no)
