-- uses: linear_shares, logistic_scores
SELECT customer_id, (SELECT intercept FROM saved_models WHERE model_name = 'logistic') + sum(base_share) AS base_value,
    output AS model_output, list(contribution ORDER BY feature_no) AS contributions
FROM linear_shares JOIN logistic_scores ON origin = 'stored' AND record_id = customer_id
GROUP BY customer_id, output
