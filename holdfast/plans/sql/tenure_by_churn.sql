SELECT churn, round(avg(tenure) + sign(avg(tenure)) * 1e-11, 1) AS avg_tenure_months
FROM customers JOIN churn_status USING (customer_id)
GROUP BY churn
