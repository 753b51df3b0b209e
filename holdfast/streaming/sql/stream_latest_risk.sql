-- uses: request_scores
SELECT customer_id, request_id, requested_at, churn_probability, risk_level
FROM request_scores
WHERE NOT completed AND customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC NULLS LAST, request_id DESC) = 1
