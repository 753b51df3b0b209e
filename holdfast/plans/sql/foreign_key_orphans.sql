SELECT *
FROM (
    SELECT 'accounts' AS table_name, customer_id FROM accounts
    UNION ALL SELECT 'services', customer_id FROM services
    UNION ALL SELECT 'churn_status', customer_id FROM churn_status
)
WHERE customer_id NOT IN (SELECT customer_id FROM customers)
