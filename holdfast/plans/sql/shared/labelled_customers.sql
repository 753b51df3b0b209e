-- uses: customer_analysis_table
SELECT *, (churn IS NOT DISTINCT FROM 'Yes')::INTEGER AS churn_binary,
    CASE
        WHEN tenure BETWEEN 0 AND 12 THEN '0-12'
        WHEN tenure BETWEEN 13 AND 24 THEN '13-24'
        WHEN tenure BETWEEN 25 AND 48 THEN '25-48'
        WHEN tenure BETWEEN 49 AND 1000 THEN '49+'
    END AS tenure_bucket
FROM customer_analysis_table
