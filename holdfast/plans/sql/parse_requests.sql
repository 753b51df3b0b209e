-- uses: distinct_requests, request_fields
WITH known AS (
    SELECT *, name IN ('tenure', 'monthly_charges', 'total_charges', 'contract_ordinal', 'senior_citizen', 'partner',
        'dependents', 'phone_service', 'paperless_billing') AS is_number
    FROM request_fields
    WHERE is_number OR name IN ('gender', 'multiple_lines', 'internet_service', 'payment_method', 'online_security',
        'online_backup', 'device_protection', 'tech_support', 'streaming_tv', 'streaming_movies')
), checked AS (
    SELECT request_id,
        CASE WHEN body IS NULL THEN 'bad_json' WHEN bool_or(is_number AND amount IS NULL) THEN 'bad_number' ELSE 'valid' END
            AS status,
        coalesce(max(amount) FILTER (name = 'tenure'), 0) AS tenure,
        coalesce(max(amount) FILTER (name = 'monthly_charges'), 0) AS monthly_charges,
        coalesce(max(amount) FILTER (name = 'total_charges'), 0) AS total_charges,
        coalesce(trunc(max(amount) FILTER (name = 'contract_ordinal')), 0) AS contract_ordinal,
        coalesce(trunc(max(amount) FILTER (name = 'senior_citizen')), 0) AS senior_citizen,
        coalesce(trunc(max(amount) FILTER (name = 'partner')), 0) AS partner,
        coalesce(trunc(max(amount) FILTER (name = 'dependents')), 0) AS dependents,
        coalesce(trunc(max(amount) FILTER (name = 'phone_service')), 0) AS phone_service,
        coalesce(trunc(max(amount) FILTER (name = 'paperless_billing')), 0) AS paperless_billing,
        (19 - count(name))::INTEGER AS missing_fields
    FROM distinct_requests LEFT JOIN known USING (request_id)
    GROUP BY request_id, body
)
FROM checked WHERE status = 'valid'
UNION ALL BY NAME SELECT request_id, status FROM checked WHERE status <> 'valid'
