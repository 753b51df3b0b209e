SELECT senior_citizen, count(*) AS total_customers,
    (20000 * count(*) FILTER (churn = 'Yes') + count(*)) // nullif(2 * count(*), 0) / 100 AS churn_rate_pct
FROM customers JOIN churn_status USING (customer_id)
GROUP BY senior_citizen
