-- uses: outcomes
SELECT model_name, risk_level, count(*) AS customer_count, avg(churn_probability) AS mean_probability,
    avg(actual) AS observed_rate, sum(actual) / nullif(sum(sum(actual)) OVER (PARTITION BY model_name), 0) AS churner_share
FROM outcomes
GROUP BY model_name, risk_level
