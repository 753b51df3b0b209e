-- uses: score_stored_customers
SELECT *, (churn IS NOT DISTINCT FROM 'Yes')::INTEGER AS actual, round(churn_probability, 6) AS score
FROM score_stored_customers JOIN churn_status USING (customer_id)
