SELECT (20000 * count(*) FILTER (churn = 'Yes') + count(*)) // nullif(2 * count(*), 0) / 100 AS churn_rate_pct
FROM churn_status
