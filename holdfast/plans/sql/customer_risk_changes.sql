-- uses: request_scores
SELECT request_id, customer_id, requested_at, lag(request_id) OVER history AS previous_request_id,
    lag(risk_level) OVER history AS previous_level, risk_level
FROM request_scores
WHERE NOT completed AND customer_id IS NOT NULL AND requested_at IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY requested_at, request_id)
QUALIFY previous_level <> risk_level
