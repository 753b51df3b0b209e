SELECT churn, round(favg(monthly_charges) + sign(favg(monthly_charges)) * 1e-9, 2) AS avg_monthly_charges
FROM accounts JOIN churn_status USING (customer_id)
GROUP BY churn
