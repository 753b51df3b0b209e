SELECT *
FROM customers
JOIN accounts USING (customer_id)
JOIN services USING (customer_id)
JOIN churn_status USING (customer_id)
