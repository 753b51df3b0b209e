-- uses: request_scores
SELECT request_id, churn_probability, risk_level, top_reasons FROM request_scores WHERE NOT completed
