-- uses: scaled_inputs
WITH outputs AS (
    SELECT origin, record_id,
        (SELECT intercept FROM saved_models WHERE model_name = 'logistic') + sum(coefficient * scaled) AS output
    FROM scaled_inputs GROUP BY origin, record_id
)
SELECT *, 1 / (1 + exp(-output)) AS p,
    CASE WHEN p >= 0.66 THEN 'High' WHEN p >= 0.33 THEN 'Medium' ELSE 'Low' END AS risk_level
FROM outputs
