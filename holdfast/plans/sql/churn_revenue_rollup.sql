SELECT (2 - grouping(contract) - grouping(payment_method))::INTEGER AS detail_level, contract, payment_method,
    count(*) AS customer_count, count(*) FILTER (churn = 'Yes') AS churned_count,
    round(coalesce(sum(monthly_charges::DECIMAL(30, 9)), 0), 2)::DOUBLE AS monthly_revenue,
    round(coalesce(sum(monthly_charges::DECIMAL(30, 9)) FILTER (churn = 'Yes'), 0), 2)::DOUBLE AS lost_monthly_revenue
FROM accounts JOIN churn_status USING (customer_id)
GROUP BY ROLLUP (contract, payment_method)
