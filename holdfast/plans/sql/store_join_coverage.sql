-- uses: stored_ids
SELECT *, count(*) AS customer_count, 100.0 * count(*) / (SELECT count(*) FROM stored_ids) AS share_pct
FROM (
    SELECT customer_id IN (SELECT customer_id FROM customers) AS in_customers,
        customer_id IN (SELECT customer_id FROM accounts) AS in_accounts,
        customer_id IN (SELECT customer_id FROM services) AS in_services,
        customer_id IN (SELECT customer_id FROM churn_status) AS in_churn_status
    FROM stored_ids
)
GROUP BY in_customers, in_accounts, in_services, in_churn_status
