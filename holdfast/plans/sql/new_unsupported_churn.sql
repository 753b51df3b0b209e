SELECT count(*) AS segment_size,
    (20000 * count(*) FILTER (churn = 'Yes') + count(*)) // nullif(2 * count(*), 0) / 100 AS churn_rate_pct
FROM customers JOIN services USING (customer_id) JOIN churn_status USING (customer_id)
WHERE tenure < 6 AND tech_support = 'No'
