-- uses: parse_requests, request_fields, stored_fills
-- The model inputs of each valid request, as it was sent and as `completed` from the store.
WITH variants AS (
    SELECT *, unnest([false, true]) AS completed FROM parse_requests WHERE status = 'valid'
), fields AS (
    SELECT request_id, name, content, unnest([false, true]) AS completed FROM request_fields
    UNION ALL SELECT request_id, name, content, true FROM stored_fills
), summed AS (
    SELECT request_id, completed,
        count(*) FILTER (lower(content) IN ('yes', '1', 'true') AND name IN ('online_security', 'online_backup',
            'device_protection', 'tech_support', 'streaming_tv', 'streaming_movies')) AS total_services,
        bool_or(name = 'tech_support' AND lower(content) NOT IN ('no', '0')) AS supported,
        bool_or(name = 'payment_method' AND content IN ('Electronic check', 'Mailed check')) AS pays_by_hand,
        bool_or(name = 'phone_service' AND content = 'Yes') AS stored_phone
    FROM fields GROUP BY request_id, completed
), derived AS (
    SELECT * REPLACE (CASE WHEN stored_phone THEN 1 ELSE phone_service END AS phone_service),
        CASE WHEN tenure > 0 THEN total_charges / tenure ELSE monthly_charges END AS avg_monthly_spend_ratio,
        (tenure < 12 AND contract_ordinal = 0 AND supported IS NOT TRUE)::INTEGER AS combined_risk_flag,
        pays_by_hand::INTEGER AS payment_risk_flag
    FROM variants LEFT JOIN summed USING (request_id, completed)
), known_values AS (
    SELECT request_id, completed, feature, value
    FROM derived UNPIVOT (value FOR feature IN (
        senior_citizen, partner, dependents, tenure, paperless_billing, monthly_charges, total_charges, phone_service,
        total_services, avg_monthly_spend_ratio, combined_risk_flag, payment_risk_flag, contract_ordinal))
    UNION ALL
    SELECT request_id, completed, 'tenure_group_'
        || CASE WHEN tenure <= 12 THEN '0-12' WHEN tenure <= 24 THEN '13-24' WHEN tenure <= 48 THEN '25-48' ELSE '49+' END, 1
    FROM variants
    UNION ALL
    SELECT request_id, completed, name || '_' || content, 1
    FROM fields
    WHERE name IN ('gender', 'multiple_lines', 'internet_service', 'payment_method', 'online_security', 'online_backup',
        'device_protection', 'tech_support', 'streaming_tv', 'streaming_movies')
)
SELECT request_id, completed, m.*, coalesce(value, 0) AS value, (coalesce(value, 0) - scaler_mean) / scaler_std AS scaled
FROM (SELECT request_id, completed, unnest((SELECT list(feature) FROM model_features)) AS feature FROM variants)
JOIN model_features m USING (feature)
LEFT JOIN known_values USING (request_id, completed, feature)
