-- uses: request_inputs, distinct_requests
SELECT *, round(p, 4) AS churn_probability,
    CASE WHEN p >= 0.66 THEN 'High' WHEN p >= 0.33 THEN 'Medium' ELSE 'Low' END AS risk_level
FROM (
    SELECT request_id, completed,
        1 / (1 + exp(-(SELECT intercept FROM saved_models WHERE model_name = 'logistic') - sum(coefficient * scaled))) AS p,
        list(replace(feature, '_', ' ')
            || CASE WHEN coefficient * (scaled - background) > 0 THEN ' increases risk' ELSE ' decreases risk' END
            ORDER BY round(abs(coefficient * (scaled - background)), 9) DESC, feature_no)[1:3] AS top_reasons
    FROM request_inputs GROUP BY request_id, completed
) JOIN distinct_requests USING (request_id)
