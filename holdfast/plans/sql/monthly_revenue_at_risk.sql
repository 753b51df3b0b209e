SELECT round(sum(monthly_charges::DECIMAL(30, 9)), 2)::DOUBLE AS monthly_revenue_at_risk
FROM accounts JOIN churn_status USING (customer_id)
WHERE churn = 'Yes'
