-- uses: account_risks
SELECT contract, risk_level, count(*) AS customer_count, sum(p) AS expected_churners,
    coalesce(sum(monthly_charges), 0) AS monthly_revenue, coalesce(sum(p * monthly_charges), 0) AS expected_monthly_loss
FROM account_risks
WHERE active
GROUP BY contract, risk_level
