-- uses: derived_features, customer_categories, fit_feature_columns
WITH set_dummies AS (
    SELECT record_id, list(feature ORDER BY feature_no) AS dummies
    FROM customer_categories JOIN fit_feature_columns USING (source_column, category)
    WHERE origin = 'stored'
    GROUP BY record_id
)
SELECT customer_id,
        senior_citizen, partner, dependents, tenure, paperless_billing, monthly_charges, total_charges, phone_service,
        total_services, avg_monthly_spend_ratio, combined_risk_flag, payment_risk_flag, contract_ordinal,
    tenure_group, coalesce(dummies, []) AS dummies, (churn IS NOT DISTINCT FROM 'Yes')::INTEGER AS churn_binary
FROM derived_features JOIN churn_status ON customer_id = record_id LEFT JOIN set_dummies USING (record_id)
WHERE origin = 'stored'
