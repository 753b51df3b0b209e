SELECT contract, count(*) AS total_customers,
    (20000 * count(*) FILTER (churn = 'Yes') + count(*)) // nullif(2 * count(*), 0) / 100 AS churn_rate_pct
FROM accounts JOIN churn_status USING (customer_id)
GROUP BY contract
