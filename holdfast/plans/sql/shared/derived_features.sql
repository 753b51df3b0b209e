-- uses: customer_records
SELECT origin, record_id, senior_citizen,
    (partner IS NOT DISTINCT FROM 'Yes')::INTEGER AS partner,
    (dependents IS NOT DISTINCT FROM 'Yes')::INTEGER AS dependents,
    tenure,
    (paperless_billing IS NOT DISTINCT FROM 'Yes')::INTEGER AS paperless_billing,
    monthly_charges,
    coalesce(total_charges, 0) AS total_charges,
    (phone_service IS NOT DISTINCT FROM 'Yes')::INTEGER AS phone_service,
    len(list_filter([online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies],
        lambda taken: taken = 'Yes'))::INTEGER AS total_services,
    CASE WHEN tenure > 0 THEN coalesce(total_charges, 0) / tenure ELSE monthly_charges END AS avg_monthly_spend_ratio,
    coalesce(tenure < 12 AND contract = 'Month-to-month' AND tech_support = 'No', false)::INTEGER AS combined_risk_flag,
    coalesce(payment_method IN ('Electronic check', 'Mailed check'), false)::INTEGER AS payment_risk_flag,
    list_position(['Month-to-month', 'One year', 'Two year'], contract) - 1 AS contract_ordinal,
    CASE
        WHEN tenure BETWEEN 0 AND 12 THEN '0-12'
        WHEN tenure BETWEEN 13 AND 24 THEN '13-24'
        WHEN tenure BETWEEN 25 AND 48 THEN '25-48'
        WHEN tenure BETWEEN 49 AND 1000 THEN '49+'
        ELSE 'nan'
    END AS tenure_group,
    gender, multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support,
    streaming_tv, streaming_movies, payment_method
FROM customer_records
