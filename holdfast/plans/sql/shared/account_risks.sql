-- uses: logistic_scores
SELECT customer_id, contract, monthly_charges, p, risk_level,
    customer_id NOT IN (SELECT customer_id FROM churn_status WHERE churn = 'Yes') AS active
FROM accounts JOIN logistic_scores ON origin = 'stored' AND record_id = customer_id
