-- uses: request_scores, stored_fills
SELECT request_id, count(name)::INTEGER AS filled_count, churn_probability, risk_level
FROM request_scores LEFT JOIN stored_fills USING (request_id)
WHERE completed
GROUP BY ALL
