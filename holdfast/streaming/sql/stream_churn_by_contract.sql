-- uses: winning_updates
SELECT contract, count(*) AS total_customers,
    (20000 * count(*) FILTER (churn = 'Yes') + count(*)) // nullif(2 * count(*), 0) / 100 AS churn_rate_pct,
    round(coalesce(sum(monthly_charges::DECIMAL(30, 9)) FILTER (churn = 'Yes'), 0), 2)::DOUBLE AS lost_monthly_revenue
FROM (
    SELECT contract, monthly_charges, churn FROM winning_updates
    UNION ALL
    SELECT contract, monthly_charges, churn
    FROM accounts JOIN churn_status USING (customer_id) ANTI JOIN winning_updates USING (customer_id)
)
GROUP BY contract
